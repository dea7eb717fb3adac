"""Parquet tables partitioned by ``month_start``, for per-month reads and overwrites."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.operators.columns import create_empty_df
from trackside.sources import filesystem


class MonthlyTable:
    """A standard Parquet table partitioned by month, readable by any tool."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._staged = f"{path}/_staged/rows"
        self._unpublished = f"{path}/_staged/unpublished"

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given months."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
        return df if months is None else df.filter(build_month_filter(months))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping any partition not present in ``df``."""
        self._overwrite(df, "static")

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        self._overwrite(df, "dynamic")

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes few files per month, but still splits a large month across tasks.
        writer = df.hint("rebalance", "month_start").write.partitionBy("month_start")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )

    def revise_months(self, df: DataFrame, is_change: Column) -> list[date]:
        """Overwrite changed months with rows derived from this table, and return those months.

        A failure during an overwrite could lose the only copy of some rows. The new data is
        therefore staged first, so that ``recover`` can always complete the write.
        """
        observation = Observation()
        changed_months = F.collect_set(
            F.when(is_change, F.col("month_start").cast("string"))
        )
        df = df.observe(
            observation, F.array_join(F.sort_array(changed_months), " ").alias("months")
        )
        df.write.parquet(self._staged, mode="overwrite")
        filesystem.write_marker(
            self.spark, self._unpublished, observation.get["months"]
        )
        return self.recover()

    def recover(self) -> list[date]:
        """Publish any staged months. Call this before reading the table for ``revise_months``."""
        marker_text = filesystem.read_marker(self.spark, self._unpublished) or ""
        months = [date.fromisoformat(month) for month in marker_text.split()]
        if months:
            staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
            self.replace_months(staged_df.filter(build_month_filter(months)))
            filesystem.write_marker(self.spark, self._unpublished)
        return months


def build_month_filter(months: Collection[date]) -> Column:
    """Build a ``month_start`` predicate that supports partition pruning and row group skipping."""
    date_literals = ", ".join(f"DATE '{month.isoformat()}'" for month in sorted(months))
    return F.expr(f"month_start IN ({date_literals})" if months else "false")


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the distinct ``month_start`` values. The result is small: one value per month."""
    return df.agg(F.collect_set("month_start")).first()[0]
