"""Deduplicate DataFrames, keeping one whole row per key.

These operators use aggregations rather than window functions. Map-side partial aggregation means
that even a heavily skewed key sends only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from trackside.functions.expressions import quote_identifier
from trackside.functions.missing import count_missing_in_row

_FIXED_WIDTH_TYPES = NumericType | BooleanType | DateType | TimestampNTZType


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns, which must be non-null."""
    return _deduplicate_by_key(df, keys, order, "min")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by the ``order`` columns, which must be non-null."""
    return _deduplicate_by_key(df, keys, order, "max")


def most_complete_per_key(
    df: DataFrame, keys: Sequence[str], among: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the fewest missing values in the ``among`` columns for each key.

    The count is added as ``n_missing``. Ties are broken by ``order``, ascending.
    """
    counted_df = df.withColumn(
        "n_missing", count_missing_in_row(df.schema[name] for name in among)
    )
    return first_per_key(counted_df, keys, ["n_missing", *order])


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in keys]
    if len(order) == 1 and all(
        isinstance(f.dataType, _FIXED_WIDTH_TYPES) for f in value_fields
    ):
        # Fixed-width types allow hash aggregation, which avoids a sort.
        names = (quote_identifier(field.name) for field in value_fields)
        aggs = [
            F.expr(f"{agg_func}_by({name}, {quote_identifier(order[0])}) AS {name}")
            for name in names
        ]
        deduped_df = df.groupBy(*keys).agg(*aggs)
    else:
        # Spark uses sort aggregation here. A leading hash lets it compare numbers, not strings.
        names = dict.fromkeys([*order, *(field.name for field in value_fields)])
        deduped_df = (
            df.groupBy(F.xxhash64(*keys), *keys)
            .agg(
                F.expr(
                    f"{agg_func}(struct({', '.join(map(quote_identifier, names))})) AS _winner"
                )
            )
            .select(*keys, "_winner.*")
        )
    return deduped_df.select([quote_identifier(name) for name in df.columns])
