"""Helpers for reading corpus tables, building document keys and materializing DataFrames."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.parameters import ParameterError
from fleetgauge.runtime import resolve_output_folder

DOCUMENT_KEY = "struct<unnumbered: boolean, doc_id: long, text_hash: long>"

# A broadcast table with this many 8-byte hashes takes about 50 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Keep row groups small even when rows contain full documents, to limit reader memory usage.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 4,
}

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of every document in a corpus."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ParameterError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(folder, name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def has_words(min_words: int) -> Column:
    """Check whether ``text`` has at least ``min_words`` words separated by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Duplicate rows share a key. Keys sort by ``doc_id``, with null ids last.
    """
    # Cast to the type of the stored keys so that joining with them needs no extra shuffle.
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, in the shared folder by default, and read it back."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, path)
    df.write.options(**SMALL_ROW_GROUPS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter ``df`` by the key hashes of materialized ``keys_df`` to reduce a join's shuffle.

    If there are too many keys to broadcast, return ``df`` as is and leave filtering to the join.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    hashes = F.broadcast(keys_df.select(F.xxhash64(join_key).alias("wanted_hash")))
    return df.join(hashes, F.xxhash64(join_key) == F.col("wanted_hash"), "left_semi")
