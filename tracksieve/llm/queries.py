"""Predefined queries that each apply one operator to a directory of Parquet tables.

Each takes ``(spark, tables)``, runs over the whole table with the operator's default settings, and
summarizes the operator's output as counts and digests that are easy to compare between runs.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksieve.llm import (
    bpe,
    decontamination,
    jaccard,
    kneser_ney,
    licenses,
    perplexity,
    pii,
    quality_rules,
    secret_scan,
    toxicity,
    warc,
)
from tracksieve.llm.pii_patterns import PATTERN_KINDS
from tracksieve.llm.toxicity_model import ToxicityModel
from tracksieve.operators.groups import join_lookup
from tracksieve.session import new_workspace_path
from tracksieve.sources.tables import table_path

_DECODE_BATCH_SIZE = 256


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(tables, name))


def _span_summary(
    spans_column: str, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Return per-kind counts and a digest of the base spans, and all spans as ``kind:start:end,...``."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_column).alias("spans"),
    ]


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's credential spans, with counts of live secrets and copied examples.

    The span of an assignment covers the whole match, from the name to the end of the value.
    """
    kinds = F.lit([rule.kind for rule in secret_scan.RULES])

    def to_span(secret: Column) -> Column:
        return F.struct(
            secret.name_start.alias("start"),
            F.array_position(kinds, secret.kind).alias("rule"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def count_verdict(verdict: str) -> Column:
        return F.size(
            F.filter("secrets", lambda secret: secret.verdict == verdict)
        ).cast("long")

    secrets_df = secret_scan.find_secrets(read(spark, tables, "documents"))
    base_spans = F.filter("spans", lambda span: span.kind.isin(*secret_scan.BASE_KINDS))
    return secrets_df.withColumn(
        "spans", F.sort_array(F.transform("secrets", to_span))
    ).select(
        "doc_id",
        *_span_summary("spans", base_spans, secret_scan.BASE_KINDS),
        count_verdict("live").alias("n_live"),
        count_verdict("example").alias("n_examples"),
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files in a new workspace, then read back the record metadata."""
    archive_dir = new_workspace_path(spark, "warc")
    warc.write_archives(read(spark, tables, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans: pattern matches plus those detected by the CRF."""
    documents = read(spark, tables, "documents")
    pii_df = pii.find_personal_data(documents, pii.train_pii_model(documents))
    base_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii_df.select("doc_id", *_span_summary("spans", base_spans, PATTERN_KINDS))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shingle count, and the minimum id and size of its duplicate group."""
    return jaccard.find_similar_groups(read(spark, tables, "documents")).drop("copy_of")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the 25% held out for testing."""
    labels = read(spark, tables, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        toxicity.with_labels(read(spark, tables, "documents"), labels)
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read(spark, tables, "documents")
    model = train_toxicity_model(spark, tables)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_ids: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(token_ids), _DECODE_BATCH_SIZE):
            chunk = token_ids.slice(start, _DECODE_BATCH_SIZE)
            rows += [
                {
                    "n_tokens": len(ids),
                    "ids_sha256": hashlib.sha256(
                        ids.values.to_numpy().astype("<u4")
                    ).hexdigest(),
                    "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
                }
                for ids, text in zip(
                    chunk, tokenizer_bc.value.decode(chunk), strict=True
                )
            ]
        return pa.array(rows)

    encoded_df = bpe.encode_documents(read(spark, tables, "documents"), tokenizer)
    return encoded_df.select("doc_id", compute_digests("token_ids").alias("of")).select(
        "doc_id", "of.*"
    )


def benchmark_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contamination flag, quoted items, max coverage and min edit count."""
    documents = read(spark, tables, "documents")
    benchmark = read(spark, tables, "benchmark")
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "size(quotes) > 0 AS contaminated",
        "bigint(size(quotes)) AS n_items",
        "array_join(quotes.item_id, ',') AS items",
        "array_max(quotes.coverage) AS coverage",
        "array_min(quotes.edits) AS edits",
    )


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the highest containment score."""
    license_names = F.array_sort(F.array_distinct("matches.license"))
    return licenses.find_licenses(read(spark, tables, "documents")).select(
        "doc_id",
        F.size(license_names).cast("long").alias("n_licenses"),
        F.array_join(license_names, ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules.

    ``base_failed`` flags documents that are too short or too repetitive. Both checks are part of
    the rule cascade, so flagged documents are never kept.
    """
    statistics = quality_rules.text_statistics(spark).alias("statistics")
    verdicts_df = quality_rules.apply_rules(
        read(spark, tables, "documents"), carry=[statistics]
    )
    return verdicts_df.selectExpr(
        "doc_id",
        "statistics.*",
        f"""statistics.n_words < {quality_rules.MIN_WORDS} OR 100 * statistics.n_repeat_words
            > {quality_rules.MAX_REPEATED_PERCENT} * statistics.n_words AS base_failed""",
        "kept",
    )


def perplexity_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's perplexity and whether it is low enough for its language.

    The model is trained on all documents labelled as high quality, so those have lower perplexity
    than unseen documents of the same quality.
    """
    documents = read(spark, tables, "documents")
    good_labels = (
        read(spark, tables, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    training_df = join_lookup(
        documents.select("doc_id", "text"), good_labels, "doc_id"
    ).filter("quality = 1")
    model = kneser_ney.train_language_model(training_df)
    return perplexity.flag_low_perplexity(perplexity.score_perplexity(documents, model))
