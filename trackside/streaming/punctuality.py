"""Streaming jobs for punctuality records.

These jobs accept arbitrarily late data, so they set no watermark and never evict state.
The state holds only keys, IDs and a few measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.functions.missing import all_not_null
from trackside.operators.columns import union_by_name
from trackside.operators.joins import Lookup, lookup_join
from trackside.plans.punctuality.records import (
    VERSION_ORDER,
    load_records,
    record_versions,
    with_month,
)
from trackside.plans.stations.geography import load_label_areas
from trackside.plans.stations.matching import (
    apply_label_rules,
    load_entries,
    load_label_rules,
    stations_clean,
)
from trackside.plans.weather.feed import GALE_COLUMNS, filter_gale_readings
from trackside.schemas import (
    POSITION_KEYS,
    ROUTE_KEYS,
    ROUTE_MONTH_KEYS,
    STATION_MONTH_KEYS,
    build_schema,
)
from trackside.session import run_concurrently
from trackside.sinks.batches import BatchTable, UpsertTable
from trackside.sinks.slots import LookupKeys
from trackside.sources.scratch import create_scratch_folder, store
from trackside.streaming.runner import (
    build_append_writer,
    run_until_caught_up,
    build_foreach_batch_writer,
    replay_table,
)

_SUM_COLUMNS = ["trains_planned", "late_arrivals"]
_TOTAL_COLUMNS = ["n_routes", "n_corrected", *_SUM_COLUMNS]
_MONITORED_COLUMNS = ["record_id", "gare_depart", "published_at"]
_LABEL, _KEY = ["gare_depart"], ["gare_clean"]
_MIN_SALTS, _RECORDS_PER_SALT = 4, 1_000


class GeographyEnricher:
    """Appends deduplicated records, enriched with the region of their departure station."""

    def __init__(self, folder: str, records_df: DataFrame, label_areas_df: DataFrame):
        self.spark = spark = records_df.sparkSession
        deduplicated_df = (
            with_month(records_df)
            .filter(all_not_null("month_start"))
            .dropDuplicates(["record_id"])
        )
        self._regions = Lookup(label_areas_df.select("gare_depart", "code_region"))
        schema = StructType(
            [*deduplicated_df.schema, self._regions.rows.schema["code_region"]]
        )
        self._records = BatchTable(spark, f"{folder}/records", schema)
        self.writers = [
            build_foreach_batch_writer(
                deduplicated_df, f"{folder}/checkpoint", self._append
            )
        ]

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df if self._regions.is_small else store(batch_df)
        enriched_df = self._regions.narrowed_to(batch_df, _LABEL).join_to(
            batch_df, _LABEL
        )
        self._records.append(batch_id, enriched_df.fillna("unknown", "code_region"))

    def records(self) -> DataFrame:
        """Return the stored records."""
        return self._records.read()

    def read(self) -> DataFrame:
        """Return record and station counts and the latest publication time per region and month."""
        by_region_month = self.records().groupBy("code_region", "month_start")
        return by_region_month.agg(
            F.count("*").alias("n_records"),
            F.count_distinct("gare_depart").alias("n_stations"),
            F.max("published_at").alias("last_published"),
        )


class MonthlyTotalsAggregator:
    """Incrementally maintains monthly totals per station, applying corrections to earlier records.

    The latest record for each route-month is stored. Each batch looks up only the route-months
    it contains, and adds the delta between their new and old values to the totals.
    """

    def __init__(self, folder: str, records_df: DataFrame):
        self.spark = spark = records_df.sparkSession
        updates_df = record_versions(records_df, _SUM_COLUMNS).withColumn(
            "is_corrected", F.lit(False)
        )
        totals_schema = build_schema(
            *STATION_MONTH_KEYS, **dict.fromkeys(_TOTAL_COLUMNS, "bigint")
        )
        self.route_months = UpsertTable(
            spark,
            f"{folder}/route_months",
            updates_df.schema,
            ROUTE_MONTH_KEYS,
            indexed_by=ROUTE_MONTH_KEYS,
        )
        self.totals = UpsertTable(
            spark,
            f"{folder}/totals",
            totals_schema,
            STATION_MONTH_KEYS,
            indexed_by=STATION_MONTH_KEYS,
        )
        self.writers = [
            build_foreach_batch_writer(updates_df, f"{folder}/checkpoint", self._update)
        ]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_changes() -> DataFrame:
            existing_df = self.route_months.read(LookupKeys(batch_df, ROUTE_MONTH_KEYS))
            return store(self._before_and_after(existing_df, batch_df))

        changes_df, affected_station_months = run_concurrently(
            batch_df.sparkSession,
            [compute_changes, lambda: LookupKeys(batch_df, STATION_MONTH_KEYS)],
        )
        deltas_df = changes_df.selectExpr(
            *STATION_MONTH_KEYS,
            "int(old IS NULL)",
            "int(is_corrected) - int(old.is_corrected IS TRUE)",
            *(
                f"coalesce({name}, 0) - coalesce(old.{name}, 0)"
                for name in _SUM_COLUMNS
            ),
        )
        by_station_month = (
            self.totals.read(affected_station_months)
            .union(deltas_df)
            .groupBy(STATION_MONTH_KEYS)
        )
        # Upsert totals first, so a retry after a failure between the writes still sees the old values.
        self.totals.upsert(
            batch_id,
            by_station_month.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)),
        )
        self.route_months.upsert(batch_id, changes_df.drop("old"))

    @staticmethod
    def _before_and_after(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the latest record per route-month, with the previously stored values in ``old``."""
        old_values = F.struct("is_corrected", *_SUM_COLUMNS)
        has_multiple_ids = F.min("record_id") != F.max("record_id")
        return (
            union_by_name([existing_df.withColumn("old", old_values), updates_df])
            .groupBy(F.xxhash64(*ROUTE_MONTH_KEYS), *ROUTE_MONTH_KEYS)
            .agg(
                F.max(F.struct(*VERSION_ORDER, *_SUM_COLUMNS)).alias("current"),
                (F.max("is_corrected") | has_multiple_ids).alias("is_corrected"),
                F.max("old").alias("old"),
            )
            .select(*ROUTE_MONTH_KEYS, "current.*", "is_corrected", "old")
        )

    def read(self) -> DataFrame:
        """Return the totals for each station and month."""
        return self.totals.read()


class UnmatchedLabelMonitor:
    """Records an alert the first time a label with no matching catalogue entry appears."""

    def __init__(
        self,
        folder: str,
        records_df: DataFrame,
        rules_df: DataFrame,
        entries_df: DataFrame,
    ):
        self.spark = spark = records_df.sparkSession
        labelled_df = records_df.filter(all_not_null("gare_depart")).select(
            _MONITORED_COLUMNS
        )
        label_stats_df = (
            labelled_df.dropDuplicates(["record_id"])
            .groupBy("gare_depart")
            .agg(
                F.count("*").alias("n_records"),
                F.min("published_at").alias("first_published"),
                F.max("published_at").alias("last_published"),
            )
        )
        self._rules = Lookup(rules_df)
        self._known_keys = Lookup(entries_df.select(_KEY).distinct())
        alert_schema = build_schema("gare_depart", gare_clean="string")
        self.raised = BatchTable(spark, f"{folder}/raised", alert_schema)
        stats_schema = StructType([*alert_schema, *label_stats_df.schema[1:]])
        self.tallies = UpsertTable(spark, f"{folder}/tallies", stats_schema, _LABEL)
        self.writers = [
            build_foreach_batch_writer(
                label_stats_df, f"{folder}/checkpoint", self._raise_new, "update"
            )
        ]

    def _raise_new(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert statistics for unmatched labels and append alerts for new ones.

        Rules and matching run once per label in the batch, regardless of its record count.
        """
        labels_df = store(batch_df)
        classified_df = apply_label_rules(
            self._rules.narrowed_to(labels_df, _LABEL).join_to(labels_df, _LABEL)
        )
        eligible_df = classified_df.filter("exclusion IS NULL").select(
            *labels_df.columns, *_KEY
        )
        unmatched_df = self._known_keys.narrowed_to(eligible_df, _KEY).join_to(
            eligible_df, _KEY, "anti"
        )
        unmatched_df = self.tallies.upsert(batch_id, unmatched_df)
        self.raised.append(
            batch_id, unmatched_df.join(self.raised.read(), _LABEL, "anti")
        )

    def read(self) -> DataFrame:
        """Return each unmatched label with its lookup key and running record statistics."""
        return self.tallies.read()


class GaleJoiner:
    """Joins records to gale readings by departure station and month, regardless of arrival order.

    ``history`` holds earlier records, used to detect skewed labels on the job's first run. The
    streaming state depends on the resulting salt counts, so they are persisted with the job.
    """

    def __init__(
        self,
        folder: str,
        records_df: DataFrame,
        readings_df: DataFrame,
        stations_df: DataFrame,
        history: DataFrame,
    ):
        self.spark = records_df.sparkSession
        self._path = f"{folder}/pairs"
        sites_df = store(self._with_sites(store(stations_df)))
        sites_df = lookup_join(
            sites_df, self._salts(f"{folder}/salts", sites_df, history), ["site"]
        )
        sites_df = sites_df.fillna(_MIN_SALTS, "n_salts")
        monthly_df = with_month(records_df).select(
            "record_id", *STATION_MONTH_KEYS, "late_arrivals"
        )

        def deduplicate_and_join_sites(
            stream_df: DataFrame,
            id_column: str,
            join_keys: list[str],
            history_df: DataFrame | None = None,
        ) -> DataFrame:
            lookup = Lookup(sites_df.select(*join_keys, "site", "n_salts").distinct())
            return lookup.join_to(
                stream_df.dropDuplicates([id_column]), join_keys, "inner", history_df
            )

        # Salt records to spread hot keys across tasks. Gales are rare, so replicate them to all salts.
        salted_df = deduplicate_and_join_sites(
            monthly_df.filter(all_not_null(*STATION_MONTH_KEYS)),
            "record_id",
            _LABEL,
            history,
        )
        salted_df = salted_df.withColumn("salt", F.pmod(F.hash("record_id"), "n_salts"))
        gales_df = deduplicate_and_join_sites(
            filter_gale_readings(readings_df), "reading_id", POSITION_KEYS
        )
        gales_df = gales_df.withColumn(
            "salt", F.expr("explode(sequence(0, n_salts - 1))")
        )
        joined_df = salted_df.join(gales_df, ["site", "month_start", "salt"]).select(
            "record_id",
            "reading_id",
            *monthly_df.columns[1:],
            "obs_day",
            "wind_gusts_10m_max",
        )
        self._schema = joined_df.schema
        self.writers = [
            build_append_writer(joined_df, f"{folder}/checkpoint", self._path)
        ]

    @staticmethod
    def _salts(path: str, sites_df: DataFrame, history: DataFrame) -> DataFrame:
        """Load or compute each skewed site's salt count, sized to limit monthly records per salt."""
        monthly_counts_df = with_month(history).groupBy(STATION_MONTH_KEYS).count()
        skewed_df = monthly_counts_df.filter(
            F.col("count") > _MIN_SALTS * _RECORDS_PER_SALT
        ).join(sites_df, _LABEL)
        n_salts = (
            F.ceil(F.max("count") / _RECORDS_PER_SALT).cast("int").alias("n_salts")
        )
        salts_df = skewed_df.groupBy("site").agg(n_salts)
        salts_table = BatchTable(sites_df.sparkSession, path, salts_df.schema)
        return (
            salts_table.read()
            if salts_table.has(0)
            else salts_table.append(0, salts_df)
        )

    @staticmethod
    def _with_sites(stations_df: DataFrame) -> DataFrame:
        """Add the ``site`` join key: the label's position if it has only one, otherwise the label.

        This avoids fanning out records across a label's positions, or gales across a position's
        labels.
        """
        position = F.concat_ws(" ", F.lit("at"), *POSITION_KEYS)
        site = F.when(F.count("*") == 1, F.min(position)).otherwise(
            F.expr("'of ' || gare_depart")
        )
        sites_df = stations_df.groupBy("gare_depart").agg(site.alias("site"))
        return lookup_join(stations_df, sites_df, ["gare_depart"])

    def read(self) -> DataFrame:
        """Return one row per matched pair of record and gale reading."""
        return self.spark.read.schema(self._schema).parquet(self._path)


def _replay_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return replay_table(spark, folder, "regularite_liaisons", *columns)


def stream_geography_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's punctuality table through a ``GeographyEnricher``."""
    records_df = _replay_records(spark, folder)
    label_areas_df = load_label_areas(spark, folder)
    return run_until_caught_up(
        GeographyEnricher(
            create_scratch_folder(spark, "stream"), records_df, label_areas_df
        )
    )


def stream_corrected_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's punctuality table through a ``MonthlyTotalsAggregator``."""
    columns = ["periode", "service", *ROUTE_KEYS, *VERSION_ORDER, *_SUM_COLUMNS]
    records_df = _replay_records(spark, folder, *columns)
    return run_until_caught_up(
        MonthlyTotalsAggregator(create_scratch_folder(spark, "stream"), records_df)
    )


def stream_unmatched_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's punctuality table through an ``UnmatchedLabelMonitor``."""
    records_df = _replay_records(spark, folder, *_MONITORED_COLUMNS)
    rules_df = load_label_rules(spark, folder)
    entries_df = load_entries(spark, folder)
    return run_until_caught_up(
        UnmatchedLabelMonitor(
            create_scratch_folder(spark, "stream"), records_df, rules_df, entries_df
        )
    )


def stream_records_with_gales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's punctuality table and daily weather feed through a ``GaleJoiner``."""
    records_df = _replay_records(
        spark, folder, "record_id", "periode", "gare_depart", "late_arrivals"
    )
    readings_df = replay_table(spark, folder, "weather_daily", *GALE_COLUMNS)
    static_dfs = stations_clean(spark, folder), load_records(spark, folder)
    return run_until_caught_up(
        GaleJoiner(
            create_scratch_folder(spark, "stream"), records_df, readings_df, *static_dfs
        )
    )
