"""Streaming ingestion of landed punctuality files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.missing import all_not_null
from trackside.functions.numbers import sum_or_zero
from trackside.plans.landing.ingest import parse_punctuality
from trackside.plans.landing.records import rejected_records
from trackside.session import run_concurrently
from trackside.sinks.batches import BatchTable
from trackside.sources.deliveries import PUNCTUALITY_TABLE
from trackside.sources.scratch import create_scratch_folder, store
from trackside.streaming.runner import (
    run_until_caught_up,
    build_foreach_batch_writer,
    replay_table,
)


class FileLoader:
    """Appends each file's parsed records once. Quarantines bad files without failing the stream."""

    def __init__(self, folder: str, files_df: DataFrame):
        self.spark = spark = files_df.sparkSession
        self.records = BatchTable(
            spark, f"{folder}/records", self._typed(files_df).schema
        )
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", rejected_records(files_df).schema
        )
        deduplicated_df = files_df.filter(
            F.col("dataset") == PUNCTUALITY_TABLE
        ).dropDuplicates(["file_id"])
        self.writers = [
            build_foreach_batch_writer(
                deduplicated_df, f"{folder}/checkpoint", self._load
            )
        ]

    @staticmethod
    def _typed(files_df: DataFrame) -> DataFrame:
        return parse_punctuality(files_df, "landed_at")

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = store(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self.records.append(batch_id, self._typed(batch_df)),
                lambda: self.rejected.append(batch_id, rejected_records(batch_df)),
            ],
        )

    def read(self) -> DataFrame:
        """Return ingestion statistics for each departure label."""
        labelled_df = self.records.read().filter(all_not_null("gare_depart"))
        return labelled_df.groupBy("gare_depart").agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
            sum_or_zero("trains_planned").alias("trains_planned"),
            F.max("landed_at").alias("last_landed_at"),
        )


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's landed files through a ``FileLoader``."""
    job = FileLoader(
        create_scratch_folder(spark, "stream"),
        replay_table(spark, folder, "landed_files"),
    )
    return run_until_caught_up(job)
