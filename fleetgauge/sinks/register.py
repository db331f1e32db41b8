"""A persistent register that tracks each finding from the run that opens it to the run that closes it.

Each run's observations are also stored, so reruns and backfills can be replayed in sequence. The
result is the same as if every run had executed exactly once, in chronological order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import EPOCH, to_micros
from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import materialize
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sinks.merged import MergedTable

FINDING_KEY = ["kind", "account_id", "href"]

_ENTRY_KEY = [*FINDING_KEY, "opened"]
_ENTRY_SCHEMA = """kind string, account_id bigint, href string, opened bigint, closed bigint,
    seen array<bigint>, cleared boolean"""


class FindingsRegister:
    """Stores one entry per streak of runs that reported a (``kind``, ``account_id``, ``href``) finding.

    An account's findings depend only on runs that covered it. Run times are stored as epoch microseconds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._sightings = MergedTable(spark, f"{path}/sightings", F.col("run"))
        self._entries = KeyedTable(spark, f"{path}/entries", F.col("kind"), _ENTRY_KEY)

    def read(self) -> DataFrame:
        """Read each entry with its ``opened_at`` and ``closed_at`` run times and number of ``runs``.

        ``cleared`` is true if the closing run checked the resource and found no issue.
        """
        return self._stored().select(
            *FINDING_KEY,
            F.timestamp_micros("opened").alias("opened_at"),
            F.timestamp_micros("closed").alias("closed_at"),
            F.size("seen").alias("runs"),
            "cleared",
        )

    def record(
        self, run_time: datetime, observations: DataFrame, accounts: DataFrame | None
    ) -> None:
        """Record a run, opening, extending or closing the entries of ``accounts`` (all if ``None``).

        ``observations`` has one row per finding key checked, flagged ``found`` if it had an issue.
        Only entries that were not closed before the run are read and rewritten.
        """
        run_micros = to_micros(run_time - EPOCH)

        def filter_accounts(df: DataFrame) -> DataFrame:
            return (
                df if accounts is None else df.join(accounts, "account_id", "left_semi")
            )

        self._store(run_micros, observations, accounts)
        replay_df = self._sightings.read(
            [name for name in self._sightings.partitions() if int(name) >= run_micros]
        )
        active_df = filter_accounts(
            self._stored().filter(F.isnull("closed") | (F.col("closed") >= run_micros))
        )
        entries = materialize(
            _replay_entries(
                run_micros,
                active_df,
                filter_accounts(replay_df),
                replay_df.filter(F.isnull("kind")),
            )
        )
        tombstones = active_df.join(entries, _ENTRY_KEY, "left_anti").withColumn(
            "withdrawn", F.lit(True)
        )
        self._entries.revise(
            entries.withColumn("withdrawn", F.lit(False)).unionByName(tombstones)
        )

    def _stored(self) -> DataFrame:
        if self._entries.exists():
            return self._entries.read()
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet()

    def _store(
        self, run_micros: int, observations: DataFrame, accounts: DataFrame | None
    ) -> None:
        """Store a run's observations and coverage rows (null ``kind``; a null account means all)."""
        all_accounts = self._spark.sql("SELECT CAST(NULL AS BIGINT) AS account_id")
        coverage = all_accounts if accounts is None else accounts
        run_df = observations.select(*FINDING_KEY, "found").unionByName(
            coverage, allowMissingColumns=True
        )
        run_df = run_df.withColumn("run", F.lit(run_micros).cast("long"))
        if accounts is not None and self._sightings.exists():
            other_accounts_df = self._sightings.read([run_micros]).join(
                accounts, "account_id", "left_anti"
            )
            run_df = run_df.unionByName(other_accounts_df)
        self._sightings.overwrite(run_df, [run_micros])


def _attach_run_calendar(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add a ``calendar`` column with the runs that covered each row's account, in ascending order."""
    global_runs = [row.run for row in coverage.filter(F.isnull("account_id")).collect()]
    account_runs = coverage.groupBy("account_id").agg(
        F.collect_set("run").alias("calendar")
    )
    runs = F.array_union(
        F.coalesce("calendar", F.array()), F.lit(global_runs).cast("array<bigint>")
    )
    return lookup(df, account_runs, ["account_id"]).withColumn(
        "calendar", F.sort_array(runs)
    )


def _replay_entries(
    run_micros: int, active_df: DataFrame, observations: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Roll active entries back to before ``run_micros``, then replay the observations from there."""
    prior_runs = F.filter("seen", lambda seen_micros: seen_micros < run_micros).alias(
        "seen"
    )
    prior_entries = active_df.filter(F.col("opened") < run_micros).select(
        *FINDING_KEY, prior_runs
    )
    findings = observations.filter("found").select(
        *FINDING_KEY, F.array("run").alias("seen")
    )
    # A prior entry's runs are not in the calendar, so it gets step 0. Gaps and islands: step minus
    # rank is constant across consecutive steps of the same finding.
    step = F.array_position("calendar", F.col("seen")[0]).cast("int")
    rank = F.row_number().over(Window.partitionBy(*FINDING_KEY).orderBy("step"))
    streaks = (
        _attach_run_calendar(prior_entries.union(findings), coverage)
        .withColumn("step", step)
        .withColumn("series", F.col("step") - rank)
        .groupBy(*FINDING_KEY, "series")
        .agg(
            F.sort_array(F.flatten(F.collect_list("seen"))).alias("seen"),
            F.max_by(F.get("calendar", F.col("step")), "step").alias("run"),
        )
    )
    return streaks.join(
        observations.filter(~F.col("found")), [*FINDING_KEY, "run"], "left"
    ).select(
        *FINDING_KEY,
        F.col("seen")[0].alias("opened"),
        F.col("run").alias("closed"),
        "seen",
        F.isnotnull("found").alias("cleared"),
    )
