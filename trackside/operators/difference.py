"""Compute the minimal deletes and inserts that turn one keyless table into another.

Rows are compared on all columns and may have duplicates. Only their SHA-256 digests are shuffled,
after duplicates are counted map-side. The tables are rescanned only to fetch the rows that differ.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trackside.functions.expressions import column
from trackside.functions.missing import is_floating_point
from trackside.functions.numbers import ZERO_TOLERANCE, sum_or_zero
from trackside.operators.columns import union_by_name
from trackside.operators.joins import lookup_join
from trackside.sources.scratch import store, materialize_with_metrics

DIFF_COUNT_COLUMNS = ["n_kept", "n_deleted", "n_inserted"]
COPIES_PER_TASK = 100_000
_CELLS_PER_UNIT = 1e6


class TableDiff:
    """Multiset diff between ``current_df``, which also has a ``row_id_col``, and ``target_df``.

    For each distinct row, the number of copies kept is the smaller of its two counts. Comparison
    is null-safe, and ``rounded`` columns are compared with a floating-point tolerance. ``counts``
    has the ``DIFF_COUNT_COLUMNS`` and ``label`` per distinct row, and ``totals`` sums the counts.
    """

    def __init__(
        self,
        current_df: DataFrame,
        target_df: DataFrame,
        row_id_col: str,
        label: Column,
        rounded: Collection[str] = (),
        copies_per_task: int = COPIES_PER_TASK,
    ):
        self._held = current_df
        self._target = target_df
        self._address = row_id_col
        self._digest = _digest(target_df.schema.fields)
        self._copies_per_task = copies_per_task
        group_cols = [self._digest.alias("digest"), label.alias("label")]
        if approx_cols := [
            column(name) for name in target_df.columns if name in rounded
        ]:
            exact_digest = _digest(
                [f for f in target_df.schema if f.name not in rounded]
            )
            group_cols += [
                exact_digest.alias("exact"),
                F.array(approx_cols).alias("figures"),
            ]
        combined_df = union_by_name(
            df.select(*group_cols, F.lit(is_current).alias("is_held"))
            for df, is_current in [(current_df, True), (target_df, False)]
        )
        row_counts = combined_df.groupBy(combined_df.columns[:-1]).agg(
            F.count_if("is_held").alias("n_held"),
            F.count_if(~F.col("is_held")).alias("n_target"),
        )
        if approx_cols:
            row_counts = _merge_near_duplicates(store(row_counts))
        else:
            row_counts = row_counts.withColumn("held_as", F.array("digest"))
        diff_counts = row_counts.selectExpr(
            "*",
            "least(n_held, n_target) AS n_kept",
            "greatest(n_held - n_target, 0) AS n_deleted",
            "greatest(n_target - n_held, 0) AS n_inserted",
        )
        metrics = {name: sum_or_zero(name) for name in DIFF_COUNT_COLUMNS}
        self.counts, self.totals = materialize_with_metrics(diff_counts, **metrics)

    def surplus(self) -> DataFrame:
        """Return the row IDs to delete. Duplicates are numbered in salted buckets to limit skew."""
        deletes = self.counts.filter("n_deleted > 0").select(
            F.col("digest").alias("row"),
            F.explode("held_as").alias("digest"),
            "n_held",
            "n_kept",
        )
        row_ids = self._held.select(
            self._digest.alias("digest"), F.col(self._address).alias("at")
        )
        salt = F.pmod(F.xxhash64("at"), F.ceil(F.col("n_held") / self._copies_per_task))
        salted = store(
            lookup_join(row_ids, deletes, ["digest"], "inner").withColumn("lot", salt)
        )
        cumsum = F.sum("count").over(Window.partitionBy("row").orderBy("lot"))
        offsets = (
            salted.groupBy("row", "lot")
            .count()
            .withColumn("before", cumsum - F.col("count"))
        )
        row_number = F.row_number().over(Window.partitionBy("row", "lot").orderBy("at"))
        numbered = salted.withColumn("place", row_number).join(offsets, ["row", "lot"])
        return numbered.filter("before + place > n_kept").select(
            F.col("at").alias(self._address)
        )

    def shortfall(self) -> DataFrame:
        """Return the rows to insert, repeated once per missing copy."""
        inserts = self.counts.filter("n_inserted > 0").select("digest", "n_inserted")
        target_df = self._target.select(
            self._digest.alias("digest"), F.struct("*").alias("row")
        )
        deduped = lookup_join(target_df, inserts, ["digest"], "inner").dropDuplicates(
            ["digest"]
        )
        step = self._copies_per_task
        batches = deduped.selectExpr(
            "*", f"explode(sequence(1L, n_inserted, {step}L)) AS start"
        )
        repeat_expr = f"explode(sequence(start, least(start + {step - 1}, n_inserted)))"
        return (
            batches.repartition("digest", "start")
            .selectExpr("row", repeat_expr)
            .select("row.*")
        )


def _digest(fields: list[StructField]) -> Column:
    # Adding zero normalizes -0.0 to 0.0, since databases treat them as equal.
    values = (
        column(f.name) + 0.0 if is_floating_point(f) else column(f.name) for f in fields
    )
    strings = F.array([value.cast("string") for value in values]).cast("array<string>")
    return F.unhex(F.sha2(F.to_json(strings), 256))


def _merge_near_duplicates(row_counts: DataFrame) -> DataFrame:
    """Merge the counts of rows that differ only by rounding, preferring a target row's digest.

    Such rows have similar magnitudes, so only the same and adjacent magnitude bins are compared.
    """
    magnitude = F.expr(
        "log1p(aggregate(figures, 0D, (total, x) -> total + abs(coalesce(x, 0))))"
    )
    binned = row_counts.withColumn("cell", F.rint(magnitude * _CELLS_PER_UNIT))
    candidates = binned.selectExpr(
        "exact",
        "explode(array(cell - 1, cell, cell + 1)) AS cell",
        "digest AS other",
        "figures AS other_figures",
    )
    is_close = f"a <=> b OR abs(a - b) <= {ZERO_TOLERANCE} * greatest(1, least(abs(a), abs(b)))"
    all_close = f"forall(zip_with(figures, other_figures, (a, b) -> {is_close}), is_so -> is_so)"
    matches = binned.join(candidates, ["exact", "cell"]).filter(all_close)
    clustered = matches.groupBy("digest", "label", "n_held", "n_target").agg(
        F.min("other").alias("leader")
    )
    merged = clustered.groupBy("leader", "label").agg(
        F.expr("coalesce(min(digest) FILTER (WHERE n_target > 0), leader) AS digest"),
        F.expr("collect_list(digest) FILTER (WHERE n_held > 0) AS held_as"),
        *(F.sum(name).alias(name) for name in ["n_held", "n_target"]),
    )
    return merged.drop("leader")
