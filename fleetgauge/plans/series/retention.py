"""Two-tier agent history: raw recent data points and daily rollups of older ones."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import DAY, EPOCH, to_micros, utc_day
from fleetgauge.operators import agent
from fleetgauge.parameters import (
    Instant,
    TimeRange,
    parse_day,
    parse_instants,
    parse_positive_days,
)
from fleetgauge.runtime import materialize, resolve_output_folder
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.tables import Tables

RAW, DAILY = "raw", "daily"
AGENT_SERIES = (*agent.INSTANCE_KEY, "metric")

# Each raw row holds one day of a window; ``origin`` is that window's original start time.
_ORIGIN_KEY = [*AGENT_SERIES, "origin"]
_ALL_TIME = TimeRange(EPOCH.replace(year=1), EPOCH.replace(year=9999))


def _start_of_day(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def _collect_distinct_days(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("day").distinct().collect()]


def _build_raw_rows(windows: DataFrame, period: TimeRange) -> DataFrame:
    """Clip ``windows`` to their ``day`` and ``period``, add statistics and drop empty rows."""
    start = F.greatest(_start_of_day(F.col("day")), F.lit(period.start))
    end = F.least(_start_of_day(F.date_add("day", 1)), F.lit(period.end))
    clipped = agent.clip_windows(windows.filter(start < end), start, end)
    values = F.array_compact(agent.points_between(start, end))
    summarized = clipped.withColumn("values", values).withColumn(
        "summary", agent.summarize_readings(F.array_remove("values", 0.0))
    )
    return summarized.select(
        *_ORIGIN_KEY,
        "day",
        F.lit(RAW).alias("tier"),
        F.size("values").cast("long").alias("points"),
        F.col("summary.count").cast("long").alias("readings"),
        "summary.total",
        F.col("summary.min").alias("minimum"),
        F.col("summary.max").alias("maximum"),
        "fetch_id",
        "window_start",
        "variables_data",
        F.lit(None).cast("timestamp").alias("horizon"),
    ).filter(F.col("points") > 0)


def _split_by_day(windows: DataFrame) -> DataFrame:
    first, last = (
        F.unix_date(utc_day(ts)) for ts in ("window_start", agent.last_point_time())
    )
    exploded = windows.withColumn("day", F.explode(F.sequence(first, last)))
    return exploded.withColumn("day", F.date_from_unix_date("day"))


def _summary_aggregates() -> list[Column]:
    """Return aggregate expressions for either tier that weight all readings equally."""
    return [
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("readings")).alias("average"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    ]


class AgentHistory:
    """A single-writer store of agent data points, partitioned by tier and UTC day.

    Rows in both tiers store their count, sum, minimum and maximum, so statistics never need the
    individual points. Each change is one atomic table version update that removes raw points and
    adds their rollups together, so an interrupted job cannot lose or double-count points.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, F.concat_ws("_", "tier", "day"))
        empty_df = spark.read.schema(SCHEMAS["monitoring_data"].struct).parquet()
        empty_df = _split_by_day(empty_df.withColumn("origin", F.col("window_start")))
        self._no_rows = _build_raw_rows(empty_df, _ALL_TIME)

    def horizon(self) -> datetime:
        """Return the timestamp before which only daily rollups are retained."""
        latest_rollups = self._read(DAILY, self._days(DAILY)[-1:])
        (horizon,) = latest_rollups.agg(F.max(F.unix_micros("horizon"))).first()
        return (
            _ALL_TIME.start
            if horizon is None
            else EPOCH + horizon * datetime.resolution
        )

    def load(self, monitoring: DataFrame) -> None:
        """Upsert new and re-fetched windows, rewriting only the affected day partitions.

        Rollups are final, so points before the :meth:`horizon` are ignored.
        """
        period = TimeRange(self.horizon(), _ALL_TIME.end)
        stored = self._read(RAW, self._days(RAW))
        stored_fetch_ids = stored.groupBy(*_ORIGIN_KEY).agg(
            F.max("fetch_id").alias("known")
        )
        incoming = agent.get_latest_windows(monitoring, period)
        joined = incoming.withColumn("origin", F.col("window_start")).join(
            stored_fetch_ids, _ORIGIN_KEY, "left"
        )
        updates = materialize(joined.filter("known IS NULL OR known < fetch_id"))
        added = _build_raw_rows(_split_by_day(updates), period)
        replaced = stored.join(updates, _ORIGIN_KEY, "left_semi")
        if days := _collect_distinct_days(
            added.select("day").union(replaced.select("day"))
        ):
            unchanged = self._read(RAW, days).join(updates, _ORIGIN_KEY, "left_anti")
            self._table.overwrite(
                added.unionByName(unchanged), self._names([RAW], days)
            )

    def condense(self, cutoff: datetime) -> None:
        """Replace the raw points before ``cutoff`` with one rollup per series and day."""
        last_day = (cutoff - datetime.resolution).date()
        days = [day for day in self._days(RAW) if day <= last_day]
        if not days or cutoff <= self.horizon():
            return
        full_days = set(days) - {cutoff.date()}
        partial_days = set(days) & {cutoff.date()}
        before_cutoff = (
            _build_raw_rows(
                self._read(RAW, partial_days), TimeRange(_ALL_TIME.start, cutoff)
            )
            .unionByName(self._read(RAW, full_days))
            .unionByName(self._read(DAILY, days))
        )
        sums = (F.sum(name).alias(name) for name in ("points", "readings", "total"))
        rollups = before_cutoff.groupBy(*AGENT_SERIES, "day").agg(
            *sums, F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum")
        )
        rollups = rollups.withColumns({"tier": F.lit(DAILY), "horizon": F.lit(cutoff)})
        retained = _build_raw_rows(
            self._read(RAW, partial_days), TimeRange(cutoff, _ALL_TIME.end)
        )
        combined = retained.unionByName(rollups, allowMissingColumns=True)
        self._table.overwrite(combined, self._names([RAW, DAILY], days))

    def points(self) -> DataFrame:
        """Return the series key, ``ts`` and ``value`` of each retained raw point."""
        raw = self._read(RAW, self._days(RAW)).drop("points")
        return agent.explode_points(raw).select(*AGENT_SERIES, "ts", "value")

    def statistics(self, start: Instant, end: Instant) -> DataFrame:
        """Return the count, average, minimum and maximum of the non-zero readings per series.

        Reads only the partitions for UTC days from ``start`` (inclusive) to ``end`` (exclusive).
        """
        start_day = parse_day(start)
        end_day = parse_day(end)
        days = [day for day in self._days(RAW, DAILY) if start_day <= day < end_day]
        return self._both_tiers(days).groupBy(*AGENT_SERIES).agg(*_summary_aggregates())

    def contents(self) -> DataFrame:
        """Return the point count, day count and :meth:`statistics` per series and tier."""
        counts = F.sum("points").alias("points"), F.count_distinct("day").alias("days")
        df = self._both_tiers(self._days(RAW, DAILY))
        return df.groupBy(*AGENT_SERIES, "tier").agg(*counts, *_summary_aggregates())

    def superseded_folders(self) -> list[str]:
        """List the folders no longer in use. Expiring them reclaims space from rolled-up points."""
        return self._table.superseded_folders()

    @staticmethod
    def _names(tiers: Iterable[str], days: Collection[date]) -> list[str]:
        return [f"{tier}_{day}" for tier in tiers for day in days]

    def _days(self, *tiers: str) -> list[date]:
        partitions = (name.split("_") for name in self._table.partitions())
        return sorted(
            {date.fromisoformat(day) for tier, day in partitions if tier in tiers}
        )

    def _read(self, tier: str, days: Collection[date]) -> DataFrame:
        if not self._table.exists():
            return self._no_rows
        return self._table.read(self._names([tier], days))

    def _both_tiers(self, days: Collection[date]) -> DataFrame:
        return self._read(RAW, days).unionByName(self._read(DAILY, days))


def agent_history_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[Instant] = defaults.WEEKLY_RUNS[-2:],
    days_kept: int = defaults.LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Limit the size of agent history by rolling up old points per series and day.

    Landed data is first loaded into the :class:`AgentHistory` at ``<output_dir>/agent_history``.
    Each run then rolls up points more than ``days_kept`` days older than its run time. Full-day
    statistics and the source table are unchanged. Returns a summary per series and tier.
    """
    retention = parse_positive_days(days_kept)
    run_times = parse_instants(run_times)
    history = AgentHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/agent_history"
    )
    history.load(Tables(spark, data_dir).monitoring_data)
    for run_time in run_times:
        history.condense(run_time - retention)
    return history.contents()
