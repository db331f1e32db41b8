"""Readers for the collector's landing zone, with one JSON Lines directory per response type."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.operators.current import get_first_row_per_key
from fleetgauge.operators.joins import broadcast_if_small, lookup
from fleetgauge.parameters import ParameterError
from fleetgauge.runtime import materialize
from fleetgauge.sinks.buckets import HashBuckets
from fleetgauge.sinks.merged import MergedTable

_CORRUPT_RECORD_COLUMN = "_unparsed"
_LINE_COLUMN = "_line"

# A compressed input file is read by a single task; small row groups make the staged copy splittable.
_STAGING_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}


def get_latest_responses(responses: DataFrame, *keys: str) -> DataFrame:
    """Return the latest response per key, breaking ties by content hash rather than file order."""
    content_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("load")))
    return get_first_row_per_key(responses, keys, F.desc("fetch_id"), content_hash)


class LandingReader:
    """Reads landed responses for ``tables``, a mapping from each table to its sources.

    A load may omit sources. For tables with multiple sources, the latest responses are persisted
    in ``<output_dir>/responses`` as a fallback for sources missing from a later load.

    Invalid records go to ``<output_dir>/quarantine.parquet`` with their source, raw text and
    rejection reason. Reloading a source overwrites its quarantine partition and its directory in
    ``<output_dir>/parsed``, where parsed records are staged as compressed Parquet during a load.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        tables: Mapping[str, Collection[str]],
    ):
        self.spark, self.output_dir = spark, output_dir
        self._landing_dir = landing_dir
        self._tables = tables
        self._landed = set(StorageDirectory(spark, landing_dir).names())
        if not self._landed:
            raise ParameterError(f"nothing has been landed in {landing_dir}")
        self._kept = set(StorageDirectory(spark, f"{output_dir}/responses").names())
        for table, sources in tables.items():
            missing = sorted(self._unavailable(sources))
            if missing and self._is_stored(table) and self.rebuilds(table):
                raise ParameterError(
                    f"the stored {table} would lose what came from {missing}"
                )
        loads_dir = StorageDirectory(spark, f"{output_dir}/responses/_loads")
        self.load = len(loads_dir.names())
        loads_dir.write(str(self.load), landing_dir)
        self._locks = {
            source: Lock() for sources in tables.values() for source in sources
        }
        self._responses: dict[str, DataFrame] = {}

    def rebuilds(self, table: str) -> bool:
        """Return whether to rebuild ``table``: one of its sources landed, or it does not exist yet."""
        return not (
            self._landed.isdisjoint(self._tables[table]) and self._is_stored(table)
        )

    def read(
        self, source: str, schema: str, required_columns: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Read the records of ``source`` that match ``schema`` and have non-null ``required_columns``.

        Each record includes its ``load`` number. A source is parsed once and reused on later calls.
        """
        with self._locks[source]:
            if source not in self._responses:
                self._responses[source] = self._latest_landing(
                    source, schema, required_columns
                )
            return self._responses[source]

    def _unavailable(self, sources: Collection[str]) -> set[str]:
        return set(sources) - self._landed - self._kept

    def _is_stored(self, table: str) -> bool:
        return StorageDirectory(self.spark, self.output_dir).has(f"{table}.parquet")

    def _latest_landing(
        self, source: str, schema: str, required_columns: Sequence[Column | str]
    ) -> DataFrame:
        if not any(
            source in sources and len(sources) > 1 for sources in self._tables.values()
        ):
            return self._parse(source, schema, required_columns)
        responses_path = f"{self.output_dir}/responses/{source}"
        if source in self._landed or source not in self._kept:
            self._parse(source, schema, required_columns).write.mode(
                "overwrite"
            ).parquet(responses_path)
        return self.spark.read.schema(f"{schema}, load int").parquet(responses_path)

    def _parse(
        self, source: str, schema: str, required_columns: Sequence[Column | str]
    ) -> DataFrame:
        paths = [f"{self._landing_dir}/{source}"] if source in self._landed else []
        record = F.from_json(
            "value",
            f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
            {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        raw_df = self.spark.read.text(paths).filter(F.trim("value") != "")
        parsed_df = raw_df.select(
            F.col("value").alias(_LINE_COLUMN), F.inline(F.array(record))
        )
        reason = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "malformed")
        for column in required_columns:
            reason = reason.when(F.isnull(column), "incomplete")
        rejection = F.struct(F.col(_LINE_COLUMN).alias("raw"), reason.alias("reason"))
        validated_df = parsed_df.withColumn(
            _LINE_COLUMN, F.when(reason.isNotNull(), rejection)
        ).drop(_CORRUPT_RECORD_COLUMN)
        staging_path = f"{self.output_dir}/parsed/{source}"
        validated_df.write.mode("overwrite").options(**_STAGING_OPTIONS).parquet(
            staging_path
        )
        validated_df = self.spark.read.schema(validated_df.schema).parquet(staging_path)
        rejected_df = validated_df.filter(F.col(_LINE_COLUMN).isNotNull()).select(
            f"{_LINE_COLUMN}.*"
        )
        quarantine_path = f"{self.output_dir}/quarantine.parquet/source={source}"
        rejected_df.write.mode("overwrite").parquet(quarantine_path)
        return (
            validated_df.filter(F.col(_LINE_COLUMN).isNull())
            .drop(_LINE_COLUMN)
            .withColumn("load", F.lit(self.load))
        )


def _drop_superseded_responses(
    responses: DataFrame, request: Sequence[str]
) -> DataFrame:
    """Keep each request's records from the load with its highest ``fetch_id``.

    If any load has no ``fetch_id`` for the request, its latest load is used instead. Superseded
    loads are computed eagerly from the key columns alone. The full records are shuffled only if the
    superseded keys are too numerous to broadcast.
    """
    keyed_df = responses.withColumn("request", F.struct(*request))
    loads_df = keyed_df.groupBy("request", "load").agg(
        F.max("fetch_id").alias("newest")
    )
    latest_fetch_load = F.when(
        F.every(F.isnotnull("newest")), F.max(F.struct("newest", "load"))["load"]
    )
    superseded_loads = F.array_remove(
        F.collect_list("load"), F.coalesce(latest_fetch_load, F.max("load"))
    )
    per_request_df = loads_df.groupBy("request").agg(superseded_loads.alias("others"))
    superseded_df = materialize(
        per_request_df.select("request", F.explode("others").alias("load"))
    )
    superseded_count = superseded_df.count()
    if not superseded_count:
        return responses
    latest_df = lookup(
        keyed_df,
        broadcast_if_small(superseded_df, superseded_count),
        ["request", "load"],
        "left_anti",
    )
    return latest_df.select(responses.columns)


class PartialLandingReader(LandingReader):
    """Reads incremental loads that cover only some requests, such as retries for one account or cloud.

    ``request_keys`` maps each source to the columns that identify a request. Incoming records replace
    the stored records for the same request, unless those were fetched later; other requests are
    unaffected. A listing is therefore replaced in full, dropping items it no longer contains, while
    fetches accumulate. Sources without request keys are not persisted, so only their incoming records
    are read. The stored responses and the tables derived from them share the same ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        tables: Mapping[str, Collection[str]],
        request_keys: Mapping[str, Sequence[str]],
    ):
        self._requests = request_keys
        self._changed: dict[str, list[str]] = {}
        super().__init__(spark, landing_dir, output_dir, tables)
        marker_paths = [f"{source}/versions" for source in request_keys]
        self.buckets = HashBuckets.at(spark, f"{output_dir}/responses", marker_paths)

    def changed_buckets(self, table: str) -> list[int]:
        """Return the account buckets of ``table`` changed by this load. Read all its sources first."""
        return sorted(
            {
                int(bucket)
                for source in self._tables[table]
                for bucket in self._changed.get(source, ())
            }
        )

    def _unavailable(self, sources: Collection[str]) -> set[str]:
        responses_dir = StorageDirectory(self.spark, f"{self.output_dir}/responses")
        return {
            s
            for s in sources
            if s in self._requests and not responses_dir.has(f"{s}/versions")
        }

    def _latest_landing(
        self, source: str, schema: str, required_columns: Sequence[Column | str]
    ) -> DataFrame:
        if source not in self._requests:
            return self._parse(source, schema, required_columns)
        key_columns = self._requests[source]
        path = f"{self.output_dir}/responses/{source}"
        drop_superseded = partial(_drop_superseded_responses, request=key_columns)
        responses_table = MergedTable(
            self.spark, path, self.buckets.of(key_columns[0]), drop_superseded
        )
        if source in self._landed or not responses_table.exists():
            self._changed[source] = responses_table.merge(
                self._parse(source, schema, required_columns)
            )
        return responses_table.read()
