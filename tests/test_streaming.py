"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetgauge.jobs import JOBS
from fleetgauge.sinks import merged
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables
from fleetgauge.statements import load_job_sql
from fleetgauge.streaming.alerts import (
    open_silent_resources_table,
    stream_cpu_alerts,
    stream_silent_resources,
)
from fleetgauge.streaming.daily_cpu import open_daily_cpu_table, stream_instance_cpu
from fleetgauge.streaming.finalized import stream_final_counter_grains
from fleetgauge.streaming.ledger import drop_seen_samples, record_samples
from fleetgauge.streaming.runner import StreamRun
from fleetgauge.streaming.sessions import stream_workspace_sessions
from fleetgauge.streaming.statistics import (
    open_statistics_table,
    stream_counter_rollups,
)
from fleetgauge.streaming.unattached import stream_unattached_volumes
from fleetgauge.streaming.validation import stream_sample_ingest
from tests import builders as make
from tests.builders import CPU_IDLE, at, make_desktop_sample, sample, write_tables
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.parallel import side_by_side

STREAMED_TABLES = {
    "stream_counter_rollups": "cloud_samples",
    "stream_period_statistics": "cloud_samples",
    "stream_memory_percent": "cloud_samples",
    "stream_final_counter_grains": "cloud_samples",
    "stream_sample_ingest": "cloud_samples",
    "stream_workspace_sessions": "cloud_samples",
    "stream_cpu_alerts": "cloud_samples",
    "stream_silent_resources": "cloud_samples",
    "stream_instance_cpu": "monitoring_data",
    "stream_unattached_volumes": "disk_volumes",
}


def counter(time, value):
    return sample("vm", time, value, namespace="Azure/Guest")


@pytest.fixture(scope="class")
def crashes(request, spark, awkward_rows, tmp_path_factory):
    original_consume = StreamRun.consume
    crashed_paths = set()

    def crash_once_after_second_batch(run, stream, handle, mode="append"):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1 and run.path("") not in crashed_paths:
                crashed_paths.add(run.path(""))
                raise RuntimeError("crashed on purpose")

        original_consume(run, stream, handle_then_crash, mode)

    def crash_and_resume(name, table):
        job = JOBS[name]
        rows = awkward_rows[table]
        job_dir = root_dir / name
        write_tables(job_dir, **(awkward_rows | {table: rows[::2]}))
        data_dir = write_tables(job_dir, **{table: rows[1::2]})
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job(spark, data_dir, output_dir=job_dir / "out", files_per_batch=1)
        result = job(spark, data_dir, output_dir=job_dir / "out", files_per_batch=1)
        return assert_matches_sql(result, load_job_sql(job), data_dir)

    root_dir = tmp_path_factory.mktemp("crashes")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamRun, "consume", crash_once_after_second_batch)
        # Keep updates pending, as in a large table. The other tests compact them.
        patch.setattr(merged, "MAX_PENDING_SHARE", 100)
        with side_by_side(request, crash_and_resume) as outcomes:
            yield outcomes


def test_hourly_rollups_include_late_samples_and_drop_duplicates(spark, land, out):
    early_sample = counter("01-02 10:10", 2)
    land(cloud_samples=[early_sample, counter("01-30", 7)])
    stream_counter_rollups(spark, land(), grain="PT1H", output_dir=out)
    data_dir = land(cloud_samples=[early_sample, counter("01-02 10:50", 4)])
    result = stream_counter_rollups(spark, data_dir, grain="PT1H", output_dir=out)
    expected = [(at("01-02 10:00"), 2, 3.0), (at("01-30"), 1, 7.0)]
    assert_rows(result, expected, "ts", "samples", "average")


def test_late_sample_merges_sessions_across_midnight(spark, land, out):
    def ingest_and_get_sessions(*times):
        data_dir = land(
            cloud_samples=[make_desktop_sample("ws", time) for time in times]
        )
        return stream_workspace_sessions(spark, data_dir, output_dir=out)

    assert ingest_and_get_sessions("01-10 23:30", "01-11 00:10").count() == 2
    expected = [("us-east-1", "ws", at("01-10 23:30"), at("01-11 00:10"), 3)]
    assert_rows(ingest_and_get_sessions("01-10 23:50"), expected)


def test_late_sample_retracts_alerts_starting_on_previous_day(spark, land, out):
    high_cpu_samples = [sample("i", f"01-10 23:{minute}0", 90) for minute in range(5)]
    assert (
        stream_cpu_alerts(
            spark, land(cloud_samples=high_cpu_samples), output_dir=out
        ).count()
        == 6
    )
    data_dir = land(cloud_samples=[sample("i", "01-11 00:30", 50)])
    expected = [("us-east-1", "i", at("01-10 18:00"), "overloaded", 5, 90.0)]
    assert_rows(stream_cpu_alerts(spark, data_dir, output_dir=out), expected)


def test_resource_that_reports_again_is_no_longer_silent(spark, land, out):
    last_seen = {
        "gone": "01-01",
        "back": "01-01",
        "just in time": "01-02",
        "live": "01-04",
    }
    data_dir = land(
        cloud_samples=[sample(name, time, 1) for name, time in last_seen.items()]
    )
    assert stream_silent_resources(spark, data_dir, output_dir=out).count() == 2
    land(cloud_samples=[sample("back", "01-03", 1), sample("gone", "01-09", None)])
    result = stream_silent_resources(spark, data_dir, output_dir=out)
    assert_rows(result, [("AWS/EC2", "gone", at("01-01"), 72.0)])


def test_shorter_refetch_retracts_days_no_longer_in_window(spark, land, out):
    def ingest_and_get_daily_cpu(fetch_id, points):
        window = make.make_window(
            "i", CPU_IDLE, points, start="01-10 23:59:40", fetch_id=fetch_id
        )
        result = stream_instance_cpu(
            spark, land(monitoring_data=[window]), output_dir=out
        )
        return result.select("day", "readings", "cpu_avg")

    land(instances=[make.instance("i")])
    days = [date(2024, 1, day) for day in (10, 11, 12)]
    assert_rows(
        ingest_and_get_daily_cpu(2, [90] * 4_322),
        list(zip(days, (1, 4_320, 1), [10.0] * 3)),
    )
    assert_rows(ingest_and_get_daily_cpu(3, [70]), [(days[0], 1, 30.0)])


def test_stale_fetch_does_not_relist_volume_as_unattached(spark, land, out):
    def ingest_and_get_unattached(fetch_id, status):
        data_dir = land(
            disk_volumes=[make.make_volume("v", fetch_id=fetch_id, status=status)]
        )
        return stream_unattached_volumes(spark, data_dir, output_dir=out).select(
            "fetch_id"
        )

    land(accounts=[make.make_account()], clouds=[make.make_cloud()])
    assert_rows(ingest_and_get_unattached(1, "available"), [(1,)])
    assert_rows(ingest_and_get_unattached(3, "in-use"), [])
    assert_rows(ingest_and_get_unattached(2, "available"), [])


def test_always_attached_volumes_are_not_written(spark, land, out):
    land(accounts=[make.make_account()], clouds=[make.make_cloud()])
    unattached = [
        make.make_volume(f"spare{number}", status="available") for number in range(20)
    ]
    stream_unattached_volumes(spark, land(disk_volumes=unattached), output_dir=out)
    files_before = set((out / "unattached/list").rglob("*.parquet"))
    attached = [
        make.make_volume(f"busy{number}", status="in-use") for number in range(20)
    ]
    result = stream_unattached_volumes(
        spark, land(disk_volumes=attached), output_dir=out
    )
    assert set((out / "unattached/list").rglob("*.parquet")) == files_before
    assert result.count() == len(unattached)


def test_invalid_samples_are_quarantined_with_reason(spark, land, out):
    samples = [
        sample("i", "01-10", 100),
        sample("i", "01-10", None, received_at=at("01-09")),
        sample("i", "01-10", 101, received_at=at("01-09")),
        make_desktop_sample("ws", "01-11", 0.5),
    ]
    stream_sample_ingest(spark, land(cloud_samples=samples * 2), output_dir=out)
    samples_path = f"{out}/sample_ingest/samples"
    accepted_df = spark.read.parquet(f"{samples_path}/status=accepted")
    assert_rows(accepted_df, [(date(2024, 1, 10), 100.0)], "day", "value")
    quarantined_df = spark.read.parquet(f"{samples_path}/status=quarantined")
    assert_rows(
        quarantined_df,
        [("null_value",), ("future_time",), ("out_of_range",)],
        "outcome",
    )


def test_final_grains_are_append_only_and_retain_late_samples(spark, land, out):
    def ingest_and_get_rollups(*samples):
        data_dir = land(cloud_samples=list(samples))
        result = stream_final_counter_grains(
            spark, data_dir, lateness_days=1, output_dir=out
        )
        return result.select("ts", "samples", "closed")

    first_sample = counter("01-10 10:00", 1)
    hour = at("01-10 10:00")
    open_rollups = [(at("01-11 10:00"), 1, False), (at("01-11 11:00"), 1, False)]
    assert_rows(
        ingest_and_get_rollups(first_sample, counter("01-11 10:00", 1)),
        [(hour, 1, False), open_rollups[0]],
    )
    after_close_df = ingest_and_get_rollups(
        first_sample, counter("01-10 10:30", 1), counter("01-11 11:00", 1)
    )
    assert_rows(after_close_df, [(hour, 2, True), *open_rollups])
    assert_rows(
        ingest_and_get_rollups(first_sample, counter("01-10 10:45", 1)),
        [(hour, 3, True), *open_rollups],
    )
    appended_df = spark.read.parquet(f"{out}/final_counters_PT1H/appended")
    expected = [(1, "first", hour, 2), (2, "late", hour, 1)]
    assert_rows(appended_df, expected, "batch", "entry", "period_start", "samples")


def test_small_batch_after_backfill_prunes_unrelated_partitions(
    spark, tmp_path_factory, out
):
    def deduplicate_batch(batch_id, samples):
        data_dir = write_tables(tmp_path_factory.mktemp("batch"), cloud_samples=samples)
        batch_df = Tables(spark, data_dir).cloud_samples
        record_samples(batch_df, batch_id, str(out))
        return drop_seen_samples(batch_df, batch_id, str(out))

    backfill = [
        counter(f"01-1{day} 0{hour}:00", 1) for day in range(5) for hour in range(6)
    ]
    assert deduplicate_batch(0, backfill).count() == 30
    assert deduplicate_batch(1, [counter("01-10 09:00", 1)]).count() == 1

    hour = int(at("01-10 02:00").replace(tzinfo=UTC).timestamp()) // 3600
    required_partitions = [
        f"{out}/day={hour // 24}/hour={number}" for number in (-1, hour)
    ]
    for file in out.rglob("*.parquet"):
        if str(file.parent) not in required_partitions:
            file.write_text(
                "Corrupted for the test, so that reading this file would fail."
            )
    small_batch = [backfill[2], counter("01-10 02:30", 7)]
    for _ in ("first run", "replay"):
        assert_rows(deduplicate_batch(2, small_batch), [(7.0,)], "value")


FLEETS = {
    "cpu_alerts/alerts": (
        stream_cpu_alerts,
        "resource_id",
        lambda name: {
            "cloud_samples": [sample(name, f"01-10 10:0{m}", 90) for m in range(5)]
        },
    ),
    "instance_cpu/days": (
        stream_instance_cpu,
        "instance_href",
        lambda name: {"monitoring_data": [make.make_window(name, CPU_IDLE, [50])]},
    ),
    "unattached/list": (
        stream_unattached_volumes,
        "href",
        lambda name: {"disk_volumes": [make.make_volume(name)]},
    ),
}


@pytest.mark.parametrize("table", FLEETS)
def test_single_resource_batch_writes_only_affected_rows(
    spark, land, out, monkeypatch, table
):
    # Parquet footers dominate files this small and would make every update look large.
    monkeypatch.setattr(merged, "MAX_PENDING_SHARE", 100)
    job, key, make_inputs = FLEETS[table]
    names, (source_table,) = [f"r{number}" for number in range(40)], make_inputs("r0")
    land(
        accounts=[make.make_account()],
        clouds=[make.make_cloud()],
        instances=[*map(make.instance, names)],
    )
    job(
        spark,
        land(
            **{source_table: [r for n in names for r in make_inputs(n)[source_table]]}
        ),
        output_dir=out,
    )
    files_before = set((out / table).rglob("*.parquet"))
    result = job(spark, land(**make_inputs("r7")), output_dir=out)
    written_df = spark.read.parquet(
        *map(str, set((out / table).rglob("*.parquet")) - files_before)
    )
    assert_rows(written_df.select(key).distinct(), [("r7",)])
    assert_rows(result.select(key).distinct(), [(name,) for name in names])


def test_stored_daily_cpu_table_matches_job_result(spark, land, out):
    data_dir = land(
        instances=[
            make.instance("listed", name="web"),
            make.instance("unlisted", metrics=()),
        ],
        monitoring_data=[
            make.make_window(i, CPU_IDLE, [70]) for i in ("listed", "unlisted", "gone")
        ],
    )
    expected = [(1, "listed", date(2024, 1, 10), "web", 1, 30.0, 30.0)]
    assert_rows(stream_instance_cpu(spark, data_dir, output_dir=out), expected)
    assert_rows(
        open_daily_cpu_table(spark, f"{out}/instance_cpu/days").read(), expected
    )


def test_polling_stream_publishes_silent_resources(spark, land, out):
    data_dir = land(
        cloud_samples=[sample("gone", "01-01", 1), sample("live", "01-04", 1)]
    )
    silent_table = open_silent_resources_table(spark, f"{out}/silent_resources/silent")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_silent_resources, spark, data_dir, output_dir=out, poll_seconds=1
        )
        while not (silent_table.exists() or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert_rows(silent_table.read(), [("AWS/EC2", "gone", at("01-01"), 72.0)])
        finally:
            query.stop()


def test_polling_stream_updates_table_until_stopped(spark, land, out):
    data_dir = land(cloud_samples=[counter("01-10", 1)])
    rollup_table = open_statistics_table(
        spark, f"{out}/counters_PT1M/grains", SERIES_KEY
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_counter_rollups, spark, data_dir, output_dir=out, poll_seconds=1
        )
        while not (rollup_table.exists() or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            land(cloud_samples=[counter("01-10", 2)])
            query.processAllAvailable()
            assert_rows(rollup_table.read(), [(2, 3.0)], "samples", "total")
        finally:
            query.stop()
    assert future.result().count() == 1


def test_tables_can_be_partitioned_by_schema_or_extra_columns(spark, land, tmp_path):
    unpartitioned = Tables(
        spark, land(cloud_samples=[counter("01-10", 1), sample("i", "01-11", 2)])
    )
    writer = unpartitioned.cloud_samples.withColumn("day", F.lit("today")).write
    writer.partitionBy("namespace", "day").parquet(f"{tmp_path}/cloud_samples.parquet")
    assert_rows(
        Tables(spark, str(tmp_path)).cloud_samples,
        collect_sorted_rows(unpartitioned.cloud_samples),
    )
    assert_rows(
        stream_counter_rollups(spark, str(tmp_path)),
        [("vm", 1.0)],
        "resource_id",
        "total",
    )


@pytest.mark.parametrize("job", [stream_cpu_alerts, stream_sample_ingest])
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, job):
    (tmp_path / "cloud_samples.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()
