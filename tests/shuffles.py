"""Helpers for inspecting a job's shuffles. Adaptive query execution must be disabled."""

import re

from pyspark.sql import DataFrame


def _find_exchanges(plan) -> list:
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    child_exchanges = [
        exchange for child in children for exchange in _find_exchanges(child)
    ]
    return (
        [plan, *child_exchanges] if plan.nodeName() == "Exchange" else child_exchanges
    )


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    exchanges = _find_exchanges(df._jdf.queryExecution().executedPlan())
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    ]


def get_shuffle_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """Return the partitioning columns of each shuffle in the DataFrame's physical plan."""
    exchanges = _find_exchanges(df._jdf.queryExecution().executedPlan())
    return [
        tuple(re.findall(r"(\w+)#", exchange.outputPartitioning().toString()))
        for exchange in exchanges
    ]
