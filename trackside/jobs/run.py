"""Run all four stages in order as a resumable pipeline."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.errors import ExportError
from trackside.functions.missing import all_not_null
from trackside.jobs.export import ExportStyle, load_final_tables, export_tables
from trackside.jobs.extract import extract
from trackside.jobs.transform import transform
from trackside.jobs.weather import weather
from trackside.operators.columns import union_by_name
from trackside.schemas import build_schema
from trackside.sinks.destinations import Destination, ParquetFolder
from trackside.sources.filesystem import read_marker, write_marker
from trackside.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

STAGES = ["extract", "transform", "weather", "export"]
_STARTED, _FINISHED = "started", "finished"


class PipelineRun:
    """A resumable run from source files to exported tables. Each new run needs its own ``folder``.

    ``input_dir`` contains the source files, the two label lists and the weather archive. The run
    writes ``raw``, ``processed`` and ``weather_batches`` under ``folder``, and checkpoints its
    state with marker files in ``progress``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        destination: Destination,
        style: ExportStyle = ExportStyle(),
    ):
        self.spark = spark
        self.inputs = input_dir
        self.destination = destination
        self.style = style
        self.raw = f"{folder}/raw"
        self.processed = f"{folder}/processed"
        self.batches = f"{folder}/weather_batches"
        self._progress = f"{folder}/progress"

    def proceed(self, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``until``, and return their names."""
        stage_runners = {
            "extract": lambda: extract(self.spark, self.inputs, self.raw),
            "transform": self._transform,
            "weather": self._weather,
            "export": self._export,
        }
        selected = STAGES[: STAGES.index(until) + 1]
        pending = [stage for stage in selected if self._noted(stage) != _FINISHED]
        for stage in pending:
            log.info("Starting stage %s", stage)
            stage_runners[stage]()
            self._note(stage, _FINISHED)
        return pending

    def _transform(self) -> None:
        transform(
            self.spark,
            self.raw,
            self.processed,
            self.inputs,
            self.style.published_headers,
        )

    def _weather(self) -> None:
        folders = self.processed, self.inputs, self.batches
        published_headers = self.style.published_headers
        weather(
            self.spark, *folders, published_headers=published_headers, write_empty=True
        )

    def _export(self) -> None:
        if not (export_id := self._noted("export_id")):
            export_id = uuid.uuid4().hex
            self._note("export_id", export_id)
        for table, df in load_final_tables(
            self.spark, self.processed, self.style
        ).items():
            step = f"export_{table}"
            state = self._noted(step)
            if state == _FINISHED:
                continue
            if state is not None and not self.destination.ignores_repeats:
                raise ExportError(
                    f"The export of {table} was cut short, and sending it again could double "
                    f"rows. Remove what arrived, then delete {self._progress}/{step}."
                )
            self._note(step, _STARTED)
            export_tables({table: df}, self.destination, export_id)
            self._note(step, _FINISHED)

    def _noted(self, step: str) -> str | None:
        return read_marker(self.spark, f"{self._progress}/{step}")

    def _note(self, step: str, value: str) -> None:
        write_marker(self.spark, f"{self._progress}/{step}", value)


def summarize_export_by_label(
    spark: SparkSession, destination: ParquetFolder
) -> DataFrame:
    """Return each exported table's row count and the total precipitation per departure label."""
    count_aliases = {
        "regularite_liaisons": "n_punctuality",
        "stations_clean": "n_stations",
        "info_geo": "n_geo",
        "weather_monthly": "n_weather",
    }
    schema = build_schema("gare_depart", "precipitation_sum")
    df = union_by_name(
        destination.read(spark, t, schema).withColumn("source", F.lit(t))
        for t in count_aliases
    )
    source = F.col("source")
    precipitation = F.when(source == "weather_monthly", F.col("precipitation_sum"))
    return (
        df.filter(all_not_null("gare_depart"))
        .groupBy("gare_depart")
        .agg(
            *(
                F.count_if(source == table).alias(name)
                for table, name in count_aliases.items()
            ),
            F.sum(precipitation).alias("precipitation_total"),
        )
    )


def full_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source files in ``folder`` and return an export summary per label.

    The run stops after the transform stage, as it would while weather is fetched for new
    stations, and then resumes. Punctuality rows are exported with their metrics unparsed.
    """
    output = output or create_scratch_folder(spark, "run")
    destination = ParquetFolder(f"{output}/exported")
    style = ExportStyle(as_delivered=True)
    PipelineRun(spark, folder, output, destination, style).proceed(until="transform")
    PipelineRun(spark, folder, output, destination, style).proceed()
    return summarize_export_by_label(spark, destination)
