"""Read and write web pages as dictionary-compressed WARC archives.

Tasks write archives in parallel, using file names unique to each task attempt. Spark then commits
a manifest of the archives from successful attempts. Readers use only the manifest, so a lost
executor can leave an orphaned file but never a missing or duplicate record.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracksieve.llm import warc_format
from tracksieve.llm.batches import Batches, map_batches, sanitize_text
from tracksieve.operators.groups import join_lookup

MANIFEST_SCHEMA = (
    "archive string, records bigint, plain_bytes bigint, stored_bytes bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary, archive string, offset bigint"
)

_BUFFER_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ArchiveSettings:
    """Deduplication, compression and file size settings for WARC archives.

    The dictionary is trained on up to ``sample_records`` complete records whose payload and URL
    total at most ``sample_record_bytes``. An archive is closed once it reaches ``archive_bytes``.
    """

    min_revisit_bytes: int = 100
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_record_bytes: int = 2**15
    level: int = 6
    archive_bytes: int = 256 * 2**20


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return an Arrow-compatible, fully qualified URI that resolves the same on every node."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme, _, rest = uri.toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ID and URL of the first page with the same payload, for duplicates to refer to."""
    hashed = pages.withColumn(
        "digest", F.when(F.length("payload") >= min_bytes, F.sha2("payload", 256))
    )
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    duplicates = (
        hashed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # Small payloads are never deduplicated. Salt their null join keys to avoid skew.
    salt = F.xxhash64("page_id", "url")
    salted = hashed.withColumn("digest", F.coalesce("digest", salt.cast("string")))
    return join_lookup(salted, duplicates, "digest", salt, "copies").selectExpr(
        *pages.columns,
        "nullif(original.page_id, page_id) AS original_id",
        "original.url AS original_url",
    )


def _train_dictionary(
    pages: DataFrame, page_count: int, date: str, settings: ArchiveSettings
) -> bytes:
    sample = (
        pages.sample(min(1.0, settings.sample_records / max(page_count, 1)), seed=0)
        .where(
            f"length(payload) + coalesce(length(url), 0) <= {settings.sample_record_bytes}"
        )
        .limit(settings.sample_records)
    )
    records = [
        warc_format.build_page_record(date, **page)
        for page in sample.toArrow().to_pylist()
    ]
    # Zstandard cannot train on too few records, so pad small samples with header-only records.
    records += [
        warc_format.build_page_record(date, n, None, b"")
        for n in range(len(records), 100)
    ]
    dictionary = zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=1024, d=8, level=settings.level
    )
    return dictionary.as_bytes()


def _write_archive(
    folder_uri: str,
    records: Iterator[bytes],
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> dict:
    """Write records to one archive until it reaches the size limit, and return its manifest row."""
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    name = f"{uuid.uuid4().hex}.warc.zst"
    count = 0
    plain_bytes = 0
    with file_system.open_output_stream(
        f"{folder}/{name}", None, _BUFFER_BYTES
    ) as file:
        size = file.write(warc_format.build_dictionary_frame(dictionary))
        size += file.write(
            compressor.compress(warc_format.build_warcinfo_record(name, date))
        )
        for record in records:
            size += file.write(compressor.compress(record))
            count, plain_bytes = count + 1, plain_bytes + len(record)
            if size >= settings.archive_bytes:
                break
    return {
        "archive": name,
        "records": count,
        "plain_bytes": plain_bytes,
        "stored_bytes": size,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to WARC archives and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is a response record and the others are revisit records. Rows tied for the lowest ID are all
    responses, and a page with a null ID is never a revisit target. Null HTML is an empty payload.
    URLs are percent-encoded, and a null or empty URL reads back as null. Empty input produces no
    archives. The write fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    folder_uri = _qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    pages_with_targets = _with_revisit_targets(payloads, settings.min_revisit_bytes)
    dictionary_bc = spark.sparkContext.broadcast(
        _train_dictionary(pages_with_targets, pages.count(), date, settings)
    )

    def write_partition(batches: Batches) -> Batches:
        records = (
            warc_format.build_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first in records:
            row = _write_archive(
                folder_uri, chain([first], records), dictionary_bc.value, date, settings
            )
            yield pa.RecordBatch.from_pylist([row])

    map_batches(pages_with_targets, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed archive, with its name, record count and sizes."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``write_archives`` into a DataFrame with ``RECORD_SCHEMA``.

    Each archive is streamed by one task, which validates checksums, lengths and digests. A revisit
    record has a null ``payload`` but reports the size and digest of the original payload.
    """
    folder_uri = _qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        file_system, path = pyarrow.fs.FileSystem.from_uri(folder_uri)
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with BufferedReader(
                file_system.open_input_file(f"{path}/{name}"), 2**20
            ) as file:
                for offset, record in warc_format.read_records(file):
                    if page := warc_format.parse_page(record):
                        rows.append(page | {"archive": name, "offset": offset})
                        buffered_bytes += len(record)
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = read_manifest(spark, folder).select("archive")
    partitioned = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return map_batches(partitioned, read_partition, RECORD_SCHEMA)
