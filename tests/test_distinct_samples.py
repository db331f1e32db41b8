"""Tests that samples are deduplicated without scan tasks buffering their entire input."""

from pyspark.sql import functions as F

from fleetgauge.operators.samples import deduplicate_samples
from fleetgauge.sources.tables import Tables
from tests.builders import sample
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows


def test_scan_stage_has_no_sort_or_aggregate(spark, land, capsys):
    data_dir = land(cloud_samples=[sample("i", "01-10", value) for value in (1, 2)] * 2)
    result = deduplicate_samples(Tables(spark, data_dir).cloud_samples)
    result.explain()
    _, scan_stage = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage
    assert_rows(result, [(1.0,), (2.0,)], "value")


def test_heavily_duplicated_samples_are_reduced_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    sample_id = F.least("id", F.lit(99)).alias("sample_id")
    result = deduplicate_samples(spark.range(50_000, numPartitions=4).select(sample_id))
    assert max(count_shuffled_rows(result)) < 110
    assert_rows(result, [(i,) for i in range(100)])
