"""Detect credentials and use ownership counts to distinguish copied examples from live secrets.

Regex rules extract candidates. For each candidate hash, distinct repositories and owners are then
counted across the corpus. A value shared by many unrelated owners comes from documentation, whereas
a high-entropy value with a single owner, in any number of repositories, is probably still valid.

Uses only the DataFrame API. The scan shuffles and stores SHA-256 digests, never the raw secrets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksieve.llm.batches import row_key, sanitize_text
from tracksieve.operators.groups import join_lookup
from tracksieve.sources.scratch import store


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose pattern ends with a single capture group for the secret.

    Matches of a ``base`` rule are always reported; other matches only if they appear to be live.
    A match of a ``named`` rule starts with the name that the secret is assigned to.
    """

    kind: str
    pattern: str
    base: bool = False
    min_length: int = 1
    named: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
        min_length=6,
        named=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})", base=True),
    SecretRule("hex", r"([0-9a-f]{24,})", base=True),
    SecretRule(
        "vendor",
        r"((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,})",
    ),
    SecretRule("jwt", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})"),
    SecretRule("url", r"://[^\s:/@]++:([^\s:/@]{6,}+)(?=@)"),
    SecretRule("bearer", r"(?:Bearer|Basic) ([\w+/.=-]{20,})"),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)

# Keywords that commonly indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|changeme|placeholder|dummy|redacted|password|your[_-]|xxxx"
)
_MIN_ENTROPY_BITS = 2.5


@dataclass(frozen=True)
class OwnershipSettings:
    """SQL expressions for a document's repository and owner, and the ``example`` thresholds.

    By default, ``source`` is parsed as ``owner/repository``; a value without a slash is also used
    as the owner. All null owners count as a single owner, and likewise for repositories.
    """

    repository: str = "source"
    owner: str = "substring_index(source, '/', 1)"
    example_repositories: int = 5
    example_owners: int = 3


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    """Extract a rule's matches, each with its end offset relative to the previous match's end.

    Spark cannot return the offsets of all regex matches. Each match therefore includes the text
    since the previous one, so a running sum of the lengths gives the offsets.
    """
    prefixed_pattern = F.lit(rf"\G(?s:.*?)({rule.pattern})")
    groups = {"piece": 0, "value": 2} | ({"named": 1} if rule.named else {})
    matches = F.arrays_zip(
        *(
            F.regexp_extract_all(text, prefixed_pattern, group).alias(key)
            for key, group in groups.items()
        )
    )

    def to_candidate(match: Column, index: Column) -> Column:
        valid_value = F.when(F.length(match.value) >= rule.min_length, match.value)
        looks_live = ~match.value.rlike(_PLACEHOLDER_PATTERN) & (
            _entropy(match.value) >= _MIN_ENTROPY_BITS
        )
        return F.struct(
            F.lit(RULES.index(rule)).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            index.alias("place"),
            F.length(match.piece).alias("advance"),
            F.length(match.value).alias("length"),
            F.length(match.named if rule.named else match.value).alias("named_length"),
            F.sha2(valid_value, 256).alias("digest"),
            looks_live.alias("looks_live"),
        )

    return F.when(
        text.rlike(rule.pattern), F.transform(matches, to_candidate)
    ).otherwise(F.array())


def _scan(documents: DataFrame, ownership: OwnershipSettings) -> DataFrame:
    """Scan the texts once and materialize each row's repository, owner and ``matches``."""
    texts_df = documents.select(
        row_key().alias("row_key"),
        "doc_id",
        F.expr(ownership.repository).alias("repository"),
        F.expr(ownership.owner).alias("owner"),
        sanitize_text().alias("text"),
    )
    matches = F.concat(*(_extract_matches(F.col("text"), rule) for rule in RULES))
    return store(
        texts_df.withColumn("matches", matches).drop("text"), "secret-candidates"
    )


def _aggregate_ownership(scanned_df: DataFrame) -> DataFrame:
    """Count occurrences, distinct repositories and distinct owners per candidate hash.

    Each step uses partial aggregation, so a widely copied value does not become a hot key.
    """
    return (
        scanned_df.select(
            "owner", "repository", F.explode("matches.digest").alias("digest")
        )
        .filter("digest IS NOT NULL")
        .groupBy("digest", "owner", "repository")
        .count()
        .groupBy("digest", "owner")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("n_repositories"))
        .groupBy("digest")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )


def _build_findings(scanned_df: DataFrame, ownership: OwnershipSettings) -> DataFrame:
    """Return one row per reported span, with its offsets, ownership counts and verdict."""
    offset_window = Window.partitionBy("row_key", "rule").orderBy("place")
    candidates_df = (
        scanned_df.filter("size(matches) > 0")
        .dropDuplicates(["row_key"])
        .select("row_key", F.inline("matches"))
        .withColumn("end", F.sum("advance").over(offset_window))
        .withColumn("start", F.expr("end - length"))
        .withColumn("name_start", F.expr("end - named_length"))
        .filter("digest IS NOT NULL")
    )
    verdict = F.expr(f"""
        CASE WHEN n_owners >= {ownership.example_owners}
                  AND n_repositories >= {ownership.example_repositories} THEN 'example'
             WHEN NOT looks_live THEN 'weak'
             WHEN n_owners > 1 THEN 'shared'
             ELSE 'live' END""")
    return (
        join_lookup(
            candidates_df,
            _aggregate_ownership(scanned_df),
            "digest",
            F.xxhash64("row_key"),
            "occurrences",
        )
        .withColumn("verdict", verdict)
        .filter(
            F.col("kind").isin(*BASE_KINDS) | F.col("verdict").isin("live", "shared")
        )
    )


def find_secrets(
    documents: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per input row, with secrets sorted by start, then rule order.

    Each secret has ``start`` and ``end`` offsets in code points (end exclusive), ``kind``,
    ``digest``, ``n_repositories``, ``n_owners`` and one of these verdicts:

    - ``example``: appears under many owners in many repositories;
    - ``weak``: a placeholder, or too low in entropy to have been generated;
    - ``shared``: looks live and appears under a few owners;
    - ``live``: looks live and appears under a single owner.

    ``name_start`` is the start of an assignment such as ``token=...``, and otherwise ``start``.
    Matches of the same kind never overlap; matches of different kinds may. Null or empty texts have
    no secrets. Duplicate rows get the same result and do not increase the ownership counts.
    """
    scanned_df = _scan(documents, ownership)
    verdict_columns = ("digest", "n_repositories", "n_owners", "verdict")
    secret = F.struct("start", "rule", "end", "kind", *verdict_columns, "name_start")
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda x: x.dropFields("rule")
    )
    secrets_df = (
        _build_findings(scanned_df, ownership)
        .groupBy("row_key")
        .agg(sorted_secrets.alias("secrets"))
    )
    return scanned_df.join(secrets_df, "row_key", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    replacement: str = "[REDACTED]",
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace all secrets except copied examples with ``replacement``, keeping all rows and columns.

    Overlapping or adjacent spans are merged into one replacement, and ``length_column`` is
    recomputed if present. Rows with nothing to redact, including null texts, are left unchanged.
    """
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr("""
        CASE WHEN covered IS NULL OR covered < start
             THEN struct(coalesce(covered, 0) AS first, start AS last) END""")
    gaps_df = (
        _build_findings(_scan(documents, ownership), ownership)
        .filter("verdict != 'example'")
        .withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("rest")
        )
    )

    # Slice a character array, because each substring call would rescan the text from the start.
    def build_redacted_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return F.array_join(part, "")

        parts = F.transform("gaps", lambda gap: slice_text(gap["first"], gap["last"]))
        return F.array_join(
            F.array_append(parts, slice_text(F.col("rest"), F.size(characters))),
            replacement,
        )

    redacted_text = F.transform(
        F.array(F.split(sanitize_text("row.text"), "")), build_redacted_text
    )[0]
    redacted_row = F.col("row").withField("text", redacted_text)
    if length_column in documents.columns:
        length = F.length(redacted_text).cast(documents.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    keyed_df = documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        join_lookup(keyed_df, gaps_df, "row_key")
        .select(
            F.when(F.col("gaps").isNull(), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )
