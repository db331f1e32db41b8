"""Run Python functions on executors over size-bounded Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetgauge.folders import StorageDirectory
from fleetgauge.runtime import get_shared_folder

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_SIZE = 2 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package = weakref.WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, in case it is only installed on the driver."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE.parent))
    zip_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    StorageDirectory(spark, get_shared_folder(spark)).write(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{get_shared_folder(spark)}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly ``chunk_size``.

    Row size comes from column ``sized_by``: a string's byte length, a list's length or an integer.
    """
    for batch in batches:
        sizes = batch[sized_by]
        if pa.types.is_list(sizes.type):
            sizes = pc.list_value_length(sizes)
        elif not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        chunk_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_size
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    sized_by: str = "text",
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each partition, split into chunks by :func:`split_batches`.

    ``func`` yields any number of rows as mappings from column name to values. Missing columns are
    filled with nulls.
    """
    _ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: to_arrow_type(field.dataType) for field in output_schema}
    input_cols = df.columns

    def to_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        return values if isinstance(values, pa.Array) else pa.array(values, data_type)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed_batches = (batch.rename_columns(input_cols) for batch in batches)
        for columns in func(split_batches(renamed_batches, sized_by, chunk_size)):
            size = len(next(iter(columns.values())))
            missing = {
                name: pa.nulls(size, types[name])
                for name in types
                if name not in columns
            }
            columns = {**columns, **missing}
            yield pa.record_batch(
                {name: to_array(columns[name], types[name]) for name in types}
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform_batches(batches)
        _release_memory()

    # Use positional names, since Spark treats a dot in a column name as nested field access.
    return df.toDF(*(f"column_{n}" for n in range(len(input_cols)))).mapInArrow(
        run, output_schema
    )


def with_batch_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_ddl: str,
    source: str = "text",
    keep_source: bool = True,
) -> DataFrame:
    """Add or replace the columns in ``result_ddl`` by applying ``func`` to column ``source``."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_df = df if keep_source else df.drop(source)
    output_schema = StructType(
        [*passthrough_df.drop(*result_schema.names).schema, *result_schema]
    )

    def add_columns(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {
                **dict(zip(chunk.schema.names, chunk.columns)),
                **func(chunk[source]),
            }

    return map_partitions(df, add_columns, output_schema, source)
