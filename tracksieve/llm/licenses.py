"""Detect license notices using MinHash LSH over sliding windows of text.

A notice is much shorter than its document, so their Jaccard similarity is near zero. Short document
windows are compared with short template segments instead. The window size and stride give a lower
bound on that similarity, and the banding is chosen so that even the worst case collides with high
probability. Each collision yields a candidate template and region, which is verified by exact
containment of the template's shingles.

The implementation uses only the DataFrame API. Windows are joined to the templates' band keys
map-side, so only collisions are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksieve.llm.batches import row_key, sanitize_text
from tracksieve.llm.license_texts import TEMPLATES
from tracksieve.operators.groups import join_lookup
from tracksieve.session import create_small_dataframe

SHINGLE_WORDS = 3

# Use a shuffle join instead of a broadcast join if the templates have more band keys than this.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class MinHashBanding:
    """A MinHash signature of ``bands`` bands with ``rows`` hashes each."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold, target recall and window settings. Lengths are in shingles."""

    containment_percent: int = 85
    recall: float = 0.999
    window: int = 8
    stride: int = 6
    max_hashes: int = 96

    @property
    def piece(self) -> int:
        """Length of the longest segment that fits in a single window at any offset."""
        return self.window - self.stride + 1

    def least_similarity(self, num_shingles: int) -> float:
        """Return a lower bound on the best window-segment similarity for a matching template.

        Missing shingles split the template into runs, and the longest run determines the overlap.
        """
        max_missing = num_shingles * (100 - self.containment_percent) // 100
        overlap = min(
            self.piece, math.ceil((num_shingles - max_missing) / (max_missing + 1))
        )
        return overlap / (self.window + min(self.piece, num_shingles) - overlap)

    def banding(self, similarity: float) -> MinHashBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall``."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if (
                    MinHashBanding(bands, rows).collision_probability(similarity)
                    >= self.recall
                ):
                    return MinHashBanding(bands, rows)
        raise ValueError(
            f"{self.max_hashes} hashes cannot give a recall of {self.recall}"
        )


def _words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, ignoring line wrapping and comment markers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words_col: str) -> Column:
    return F.expr(
        f"""
        transform(slice({words_col}, 1, greatest(size({words_col}) - {SHINGLE_WORDS - 1}, 0)),
                  (word, place) -> array_join(slice({words_col}, place + 1, {SHINGLE_WORDS}), ' '))"""
    )


def _band_keys(
    texts_df: DataFrame,
    key_col: str,
    window_size: int,
    stride: int,
    banding: MinHashBanding,
) -> DataFrame:
    """Return ``key_col``, ``start`` and ``band_key`` for each shingle window and band.

    The last window is aligned to the end of the text. Each shingle in a window is a separate
    column, which keeps all hashing in whole-stage codegen. The words are produced by a single-row
    ``explode`` so that Spark does not tokenize the text again for the filter.
    """

    def shingle_hash_sql(offset: int) -> str:
        first_word = f"least(start + {offset}, last)"
        return f"xxhash64({', '.join(f'words[{first_word} + {n}]' for n in range(SHINGLE_WORDS))})"

    def min_hash_sql(band_row: int) -> str:
        hashes = [
            f"xxhash64(shingle_{offset} ^ (seed + {band_row}))"
            for offset in range(window_size)
        ]
        return f"least({', '.join(hashes)})" if window_size > 1 else hashes[0]

    seeds = ", ".join(f"{band * banding.rows}L" for band in range(banding.bands))
    min_hashes = ", ".join(map(min_hash_sql, range(banding.rows)))
    return (
        texts_df.select(
            key_col, F.explode(F.array(_words(F.col("text")))).alias("words")
        )
        .selectExpr("*", f"size(words) - {SHINGLE_WORDS} AS last")
        .filter("last >= 0")
        .selectExpr("*", f"explode(sequence(0, last + {stride - 1}, {stride})) AS step")
        .selectExpr("*", f"greatest(least(step, last - {window_size - 1}), 0) AS start")
        .selectExpr(
            key_col,
            "start",
            *(f"{shingle_hash_sql(n)} AS shingle_{n}" for n in range(window_size)),
        )
        .selectExpr("*", f"explode(array({seeds})) AS seed")
        .selectExpr(key_col, "start", f"xxhash64({min_hashes}) AS band_key")
    )


def _verify_candidates(regions_df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return the best region per row and template, if it meets the containment threshold."""
    # A match starts in its cell or up to one window after it; padding allows for inserted words.
    padding = f"(span DIV 4 + {settings.window})"
    return (
        regions_df.withColumn(
            "first", F.expr(f"int(greatest(cell * span - {padding}, 0))")
        )
        .withColumn(
            "region", F.expr(f"slice(words, first + 1, int(2 * span + 2 * {padding}))")
        )
        .withColumn("seen", _shingles("region"))
        .withColumn("shared", F.array_intersect("seen", "shingles"))
        .filter(
            f"100 * size(shared) >= {settings.containment_percent} * size(shingles)"
        )
        .selectExpr(
            "row_key",
            "template",
            f"""struct(first + array_position(seen, shared[0]) - 1 AS first_word,
                       first + array_position(seen, element_at(shared, -1))
                             + {SHINGLE_WORDS - 1} AS end_word,
                       license,
                       size(shared) / size(shingles) AS containment) AS match""",
        )
        .groupBy("row_key", "template")
        .agg(
            F.expr(
                """min_by(match, struct(-match.containment, match.first_word, match.end_word))
                      AS match"""
            )
        )
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id`` and its license ``matches``, sorted by position, for each input row.

    ``templates`` are (license ID, text) pairs, each with at least three words of text. A match has
    ``first_word``, ``end_word`` (exclusive), ``license`` and ``containment``: the fraction of the
    template's three-word shingles found in one region. Each template is reported once, at its best
    position, with ties going to the earliest. A match is suppressed if a better one overlaps most
    of it, so one version of a license is not also reported as another. Null, empty and very short
    texts have no matches, and duplicate rows get identical results.
    """
    template_rows = [
        (idx, license_id, text) for idx, (license_id, text) in enumerate(templates)
    ]
    templates_df = (
        create_small_dataframe(
            documents.sparkSession,
            template_rows,
            "template int, license string, text string",
        )
        .withColumn("wording", _words(F.col("text")))
        .withColumn("span", F.size("wording"))
        .withColumn("shingles", F.array_distinct(_shingles("wording")))
    )
    shingle_counts = [
        row.span - SHINGLE_WORDS + 1 for row in templates_df.select("span").collect()
    ]
    if min(shingle_counts, default=0) < 1:
        raise ValueError(
            f"there must be templates, each of {SHINGLE_WORDS} words or more"
        )
    banding = settings.banding(min(map(settings.least_similarity, shingle_counts)))
    join_hint = (
        "broadcast"
        if sum(shingle_counts) * banding.bands <= MAX_BROADCAST_KEYS
        else "shuffle_hash"
    )

    texts_df = documents.select(
        row_key().alias("row_key"), "doc_id", sanitize_text().alias("text")
    )
    segments_df = _band_keys(templates_df, "template", settings.piece, 1, banding).join(
        templates_df, "template"
    )
    band_index_df = segments_df.selectExpr(
        "band_key", "template", "span", "start AS offset"
    )
    candidates_df = (
        _band_keys(texts_df, "row_key", settings.window, settings.stride, banding)
        .join(band_index_df.hint(join_hint), "band_key")
        .selectExpr("row_key", "template", "floor((start - offset) / span) AS cell")
        .distinct()
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("template", "cell")).alias("retrieved"))
    )
    regions_df = (
        join_lookup(texts_df, candidates_df, "row_key")
        .filter("retrieved IS NOT NULL")
        .withColumn("words", _words(F.col("text")))
        .select("row_key", "words", F.inline("retrieved"))
        .join(
            templates_df.select("template", "license", "span", "shingles").hint(
                join_hint
            ),
            "template",
        )
    )
    best_matches = F.expr("""
        filter(matches, one -> NOT exists(matches, other ->
            other.containment > one.containment
            AND 2 * (least(one.end_word, other.end_word)
                     - greatest(one.first_word, other.first_word))
                > one.end_word - one.first_word))""")
    matches_df = (
        _verify_candidates(regions_df, settings)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .withColumn("matches", best_matches)
    )
    return texts_df.join(matches_df, "row_key", "left").select(
        "doc_id", F.coalesce("matches", F.array()).alias("matches")
    )
