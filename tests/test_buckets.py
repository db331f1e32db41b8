"""Tests for how a stored table's bucket count is chosen and persisted."""

import pytest

from fleetgauge.parameters import ParameterError
from fleetgauge.runtime import SHUFFLE_PARTITIONS_SETTING
from fleetgauge.sinks.buckets import BUCKETS_SETTING, HashBuckets
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.streaming.alerts import last_reports, open_last_seen_table
from tests.comparison import assert_rows


def make_last_seen_df(spark, time):
    return spark.range(40).selectExpr(
        "'n' AS namespace", "id AS resource_id", f"{time} AS last_ts"
    )


@pytest.mark.parametrize(
    "partitions, buckets", [(4, 16), (200, 16), (6_400, 100), (200_000, 1024)]
)
def test_bucket_count_scales_with_shuffle_partitions(
    spark, configure, out, partitions, buckets
):
    configure({SHUFFLE_PARTITIONS_SETTING: partitions})
    assert HashBuckets.at(spark, str(out)).count == buckets


def test_bucket_assignment_is_stable_when_setting_changes(spark, configure, out):
    for time, num_buckets in enumerate([3, 64]):
        configure({BUCKETS_SETTING: num_buckets})
        table = open_last_seen_table(spark, str(out))
        table.merge(make_last_seen_df(spark, time))
    assert sorted(table.partitions()) == ["0", "1", "2"]
    assert_rows(table.read(), [("n", resource_id, 1) for resource_id in range(40)])


def test_table_without_bucket_metadata_keeps_sixteen_buckets(spark, configure, out):
    MergedTable(spark, str(out), HashBuckets(16).of("resource_id"), last_reports).merge(
        make_last_seen_df(spark, 0)
    )
    configure({BUCKETS_SETTING: 3})
    paths_before = set(out.iterdir())
    table = open_last_seen_table(spark, str(out))
    assert set(out.iterdir()) == paths_before
    table.merge(make_last_seen_df(spark, 1))
    assert_rows(table.read(), [("n", resource_id, 1) for resource_id in range(40)])


@pytest.mark.parametrize("setting", ["0", "-4", "many"])
def test_rejects_invalid_bucket_count_before_writing(spark, configure, out, setting):
    configure({BUCKETS_SETTING: setting})
    with pytest.raises(ParameterError, match=BUCKETS_SETTING):
        HashBuckets.at(spark, str(out))
    assert not out.exists()
