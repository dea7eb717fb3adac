"""Write tables as CSV that other tools can read back unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.sources.csv_tables import QUOTE_ESCAPE_OPTIONS

_OPTIONS = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # CSV files with multiline fields are not splittable, so limit their size.
    "maxRecordsPerFile": 500_000,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with comma-separated UTF-8 files, each with a header row.

    Quotes are escaped by doubling, surrounding whitespace is preserved and timestamps keep
    microsecond precision. Sorted input keeps its order when the files are read in name order.
    """
    if len(rows.columns) == 1:
        # A null in a single-column table would be written as an empty line, which readers skip.
        rows = rows.select(F.concat_ws("", "*").alias(rows.columns[0]))
    rows.write.options(**_OPTIONS).csv(path, mode="overwrite")
