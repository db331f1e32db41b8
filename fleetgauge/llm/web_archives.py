"""Convert legacy ARC crawls to deduplicated WARC files and read them back."""

import gzip
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.llm.archive_records import (
    RECORD_SCHEMA,
    REVISIT_PROFILE,
    Record,
    digest,
    read_arc,
    read_warc,
    record_id,
    warc_bytes,
)
from fleetgauge.llm.batches import CHUNK_SIZE, Columns, map_partitions
from fleetgauge.llm.corpus import stored
from fleetgauge.operators.joins import MAX_BROADCAST_ROWS, lookup
from fleetgauge.runtime import materialize

T = TypeVar("T")

ARCHIVE_BYTES = 32 * 2**20

_RECORD_OVERHEAD = 500
_WARCINFO_PAYLOAD = b"software: fleetgauge\r\nformat: WARC File Format 1.1\r\n"


def _batch_by_size(
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files as ``path`` and ``content``. Each task loads one file at a time."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _parse_records(
    files: DataFrame, reader: Callable[[str, bytes], Iterator[Record]]
) -> DataFrame:
    def estimate_size(record: Record) -> int:
        return len(record.head) + len(record.payload) + _RECORD_OVERHEAD

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_rows = (file for batch in batches for file in batch.to_pylist())
        records = (
            record
            for file in file_rows
            for record in reader(file["path"], file["content"])
        )
        for chunk in _batch_by_size(records, estimate_size, CHUNK_SIZE):
            yield dict(zip(Record._fields, map(list, zip(*chunk))))

    records = map_partitions(
        files.select("path", "content"), parse, RECORD_SCHEMA, "content"
    )
    return records.withColumn("payload_bytes", F.length("payload").cast("long"))


def parse_arc_records(files: DataFrame) -> DataFrame:
    """Parse ARC ``files`` (``path``, ``content``) into ``Record`` rows with ``payload_bytes``."""
    return _parse_records(files, read_arc)


def parse_warc_records(files: DataFrame) -> DataFrame:
    """Parse WARC ``files`` (``path``, ``content``) into ``Record`` rows with ``payload_bytes``."""
    return _parse_records(files, read_warc)


def _serialize_record(record: Record, original: dict | None) -> bytes:
    """Serialize a record to WARC bytes, as a revisit with no payload if ``original`` is given."""
    if original is None:
        return warc_bytes(record)
    revisit = record._replace(
        record_type="revisit", refers_to=original["record_id"], payload=b""
    )
    revisit_headers = {
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Profile": REVISIT_PROFILE,
    }
    return warc_bytes(revisit, revisit_headers)


def _with_revisits(
    records: DataFrame, can_dedup: Column, originals: DataFrame
) -> DataFrame:
    """Replace each duplicate payload in ``records`` with a reference to its ``original``.

    Revisits are identified without reading payloads. If the duplicated digests are few enough to
    broadcast, the remaining records are not shuffled. Otherwise they are anti-joined with the
    revisits on record id, which avoids skew from common payloads.
    """
    n_duplicated_digests = originals.count()
    if not n_duplicated_digests:
        null_original = F.lit(None).cast(originals.schema["original"].dataType)
        return records.withColumn("original", null_original)
    candidates = records.filter(can_dedup).drop("payload")
    revisits = lookup(candidates, originals, ["payload_digest"], "inner").filter(
        F.col("record_id") != F.col("original.record_id")
    )
    if n_duplicated_digests <= MAX_BROADCAST_ROWS:
        keys = originals.select("payload_digest", "original.record_id").toDF(
            "digest", "keeper"
        )
        same_payload = can_dedup & (F.col("payload_digest") == F.col("digest"))
        is_revisit = same_payload & (F.col("record_id") != F.col("keeper"))
        full_records = records.join(F.broadcast(keys), is_revisit, "left_anti")
    else:
        full_records = records.join(
            revisits.select("record_id"), "record_id", "left_anti"
        )
    return full_records.unionByName(revisits, allowMissingColumns=True)


def _build_archives(
    records: DataFrame, archive_bytes: int, compression_level: int
) -> DataFrame:
    """Build each WARC file's ``content``: a warcinfo record, then one gzip member per record."""

    def compress(content: bytes) -> bytes:
        return gzip.compress(content, compression_level, mtime=0)

    def compress_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for *fields, original in zip(*columns):
                record = Record(*fields)
                yield record.date, compress(_serialize_record(record, original))

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _batch_by_size(
            compress_records(batches), lambda x: len(x[1]), archive_bytes
        ):
            dates, members = zip(*chunk)
            warcinfo = Record(
                source=None,
                offset=0,
                record_id=record_id("warcinfo", digest(members[0])),
                record_type="warcinfo",
                date=max(dates),
                content_type="application/warc-fields",
                payload=_WARCINFO_PAYLOAD,
            )
            yield {"content": [b"".join([compress(warc_bytes(warcinfo)), *members])]}

    projected = records.select(*Record._fields, "original")
    return map_partitions(projected, build_files, "content binary", sized_by="payload")


def _write_gzip_files(archives: DataFrame, path: str) -> None:
    """Write each ``content`` value to its own file, without duplicates on task retry.

    Spark's text writer preserves raw bytes and uses the commit protocol on any file system, but
    requires a line separator. The trailing zero byte of a gzip member under 16 MiB is used for it.
    """
    content, zero = F.col("content"), F.lit(b"\0")
    padded = F.concat(content, F.lit(gzip.compress(b"", mtime=0)))
    zero_terminated = F.when(F.endswith(content, zero), content).otherwise(padded)
    text = F.substr(content, F.lit(1), F.length(content) - 1).cast("string")
    files = archives.select(zero_terminated.alias("content")).select(text)
    files.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep="\0"
    )


def add_warc_extension(spark: SparkSession, path: str) -> None:
    """Rename converted files to ``.warc.gz`` for tools that detect the format by extension.

    This makes one file system request per file, so it is intended for exporting a subset of a
    collection. The readers in this module do not require it.
    """
    directory = StorageDirectory(spark, path)
    for name in directory.names():
        if name.endswith(".txt"):
            directory.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def convert_to_warc(
    files: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Convert ARC ``files`` (``path``, ``content``) to WARC files in the new directory ``path``.

    HTTP captures become response records, other captures become resource records, and file headers
    become metadata records. Record ids are derived from the source file, offset and content.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first
    by ``precedence`` is kept and the rest become revisits of it. ``precedence`` is an expression
    over the output of ``parse_arc_records`` and defaults to the date; nulls sort last and the
    lowest record id breaks ties. The aggregation uses only digests, never payloads. The gzipped
    files keep their Spark-generated names; see ``add_warc_extension``.

    Returns the ``source``, ``offset`` and ``problem`` of records that could not be converted. URLs
    and payloads are never truncated, and empty payloads get no special treatment. Null or empty
    content yields no records, and input paths may be null. Duplicate rows are converted again with
    the same ids. Other columns are ignored, and empty input produces a directory with no records.
    """
    records = stored(parse_arc_records(files))
    can_dedup = (F.col("record_type") == "response") & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    rank = F.col("date") if precedence is None else precedence
    sort_key = F.struct(
        rank.isNull(), rank, F.struct("record_id", "target_uri", "date").alias("by")
    )
    originals = stored(
        records.filter(can_dedup)
        .groupBy("payload_digest")
        .agg(F.min(sort_key)["by"].alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    deduplicated = _with_revisits(
        records.filter(F.isnull("problem")), can_dedup, originals
    )
    _write_gzip_files(
        _build_archives(deduplicated, archive_bytes, compression_level), path
    )
    return records.filter(F.isnotnull("problem")).select("source", "offset", "problem")


def capture_index(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``parse_warc_records`` output, without payloads.

    Each revisit gets the referenced response's ``payload_bytes`` and an ``original`` struct of its
    ``target_uri``, ``date`` and ``head``. Both are null if that response is not in ``records``.
    """
    is_response = F.col("record_type") == "response"
    is_capture = F.col("record_type").isin("response", "revisit")
    captures = materialize(records.filter(is_capture).drop("payload"))
    responses = captures.filter(is_response)
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"),
        F.struct("target_uri", "date", "head").alias("original"),
        "payload_bytes",
    )
    revisits = lookup(
        captures.filter(~is_response).drop("payload_bytes"), originals, ["refers_to"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
