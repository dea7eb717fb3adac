"""Full-table Parquet writes."""

from pyspark.sql import DataFrame


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
