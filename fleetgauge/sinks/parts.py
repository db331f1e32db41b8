"""Size limits for the part files of CSV reports.

Values may contain line breaks, so the files are not splittable and each must be read by a single
task. Limiting the part file size lets a report of any size be read back in parallel.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory

PART_BYTES_SETTING = "spark.fleetgauge.reportPartBytes"
DEFAULT_PART_BYTES = 128 * 2**20

# Few reports average more bytes per row, so most are written once without measuring row sizes.
_TYPICAL_LINE_BYTES = 1024
_WIDTHS = [2**power for power in range(6, 25)]

# Two quotes, and a comma or line feed.
_FIELD_OVERHEAD_BYTES = 3


def lines_that_fit(formatted_df: DataFrame, part_bytes: int) -> int:
    """Return a per-file row limit that holds even if the largest rows end up in the same file.

    For any width, n rows take at most n * width bytes plus the total by which rows exceed that
    width. Using the best bound over several widths stops a few outliers from making every file tiny.
    """
    columns = [f"value_{index}" for index in range(len(formatted_df.columns))]
    row_overhead = _FIELD_OVERHEAD_BYTES * len(columns)
    escaped = F.replace(F.concat_ws("", *columns), F.lit('"'), F.lit('""'))
    row_sizes = formatted_df.toDF(*columns).select(
        (F.octet_length(escaped) + row_overhead).alias("size")
    )
    excesses = (F.sum(F.greatest(F.col("size") - width, F.lit(0))) for width in _WIDTHS)
    max_row_bytes, *excesses = row_sizes.agg(F.max("size"), *excesses).first()
    if max_row_bytes is None:
        return part_bytes
    capacity = (
        part_bytes
        - row_overhead
        - len("".join(formatted_df.columns).replace('"', '""').encode())
    )
    return max(
        1,
        capacity // max_row_bytes,
        *((capacity - excess) // width for width, excess in zip(_WIDTHS, excesses)),
    )


def _has_oversized_part(spark: SparkSession, path: str, part_bytes: int) -> bool:
    if StorageDirectory(spark, path).size() <= part_bytes:
        return False
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return not files.select("length").filter(F.col("length") > part_bytes).isEmpty()


def write_in_parts(
    formatted_df: DataFrame, path: str, write: Callable[[int], object]
) -> None:
    """Call ``write(rows_per_file)``, retrying with a lower limit if a file in ``path`` is too large.

    Rows are never split, so only a single-row file can still exceed the size limit. There is no
    shuffle, so row order is preserved.
    """
    spark = formatted_df.sparkSession
    part_bytes = int(spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))
    estimated_row_limit = max(1, part_bytes // _TYPICAL_LINE_BYTES)
    write(estimated_row_limit)
    if _has_oversized_part(spark, path, part_bytes):
        safe_row_limit = lines_that_fit(formatted_df, part_bytes)
        if safe_row_limit < estimated_row_limit:
            write(safe_row_limit)
