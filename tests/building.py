"""Helpers for building small test tables. Unspecified columns are null or have safe defaults."""

import sqlite3
from contextlib import closing
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.schemas import MEASURES, SCHEMAS

NAN = float("nan")
DAY = 86_400
DEFAULT_POSITION = (45.0, 1.0)


def make_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an input table from dicts, or from tuples of values for its leading columns."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: list[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def query_sqlite(db_path: Path, query: str) -> list[tuple]:
    with closing(sqlite3.connect(db_path)) as connection:
        return connection.execute(query).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with ``in_order``."""
    return in_order(df.select(*(columns or ["*"])).collect())


def in_order(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def make_record(
    record_id: int, periode="2024-01", depart="A", arrivee="B", **columns
) -> dict:
    return {
        "record_id": record_id,
        "periode": periode,
        "service": "National",
        "gare_depart": depart,
        "gare_arrivee": arrivee,
        "trains_planned": 100,
        "trains_cancelled": 0,
        "late_arrivals": 10,
        "published_at": datetime(2024, 6, 1) + timedelta(minutes=record_id),
    } | columns


def make_response(
    response_id: int,
    first_day: date,
    values: list,
    at=DEFAULT_POSITION,
    step=DAY,
    offset=3600,
    **columns,
) -> dict:
    """Build a weather response starting at local midnight, using ``values`` for every measure."""
    start = (first_day - date(1970, 1, 1)).days * DAY - offset
    return {
        "response_id": response_id,
        "latitude": at[0],
        "longitude": at[1],
        "time_start": start,
        "time_end": start + len(values) * step,
        "interval_s": step,
        "utc_offset_s": offset,
        "fetched_at": datetime(2025, 1, 1),
        **dict.fromkeys(MEASURES, values),
    } | columns


def make_reading(
    reading_id: int, day: date, value: float | None, at=DEFAULT_POSITION, **columns
) -> dict:
    """Build a weather reading received the next morning, using ``value`` for every measure."""
    return {
        "reading_id": reading_id,
        "latitude": at[0],
        "longitude": at[1],
        "obs_day": day,
        "received_at": datetime(day.year, day.month, day.day, 6) + timedelta(days=1),
        **dict.fromkeys(MEASURES, value),
    } | columns


def make_landed_file(file_id: int, dataset: str, body: str) -> tuple:
    landed_at = datetime(2025, 3, 1) + timedelta(hours=file_id)
    return (file_id, dataset, f"{dataset}_{file_id}.csv", landed_at, body)
