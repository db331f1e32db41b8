"""Helpers for building complex column expressions without Python UDFs."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import unique_column_name

_RUN_LENGTH = 256


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise evaluate it at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each field of an expensive ``struct``, evaluating it once."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def int_array_literal(values: Sequence[int]) -> Column:
    """Build an integer array literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<int>")


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of all preceding elements for each element of an integer array.

    Appending to an array copies it, so the prefix sums are built in small chunks. Each chunk is
    summed once, and its prefix sums start from the total of the preceding chunks.
    """

    def exclusive_scan(numbers: Column, initial: Column) -> Column:
        totals = F.aggregate(
            numbers,
            F.array(initial),
            lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n),
        )
        return F.slice(totals, 1, F.size(numbers))

    def split_into_chunks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_RUN_LENGTH))
        return F.transform(
            starts, lambda start: F.slice(numbers, start + 1, _RUN_LENGTH)
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, n: acc + n)
        )
        return F.flatten(
            F.zip_with(
                chunks,
                bind_once(chunk_sums, lambda sums: exclusive_scan(sums, F.lit(0))),
                exclusive_scan,
            )
        )

    return bind_once(bind_once(values, split_into_chunks), scan_chunks)
