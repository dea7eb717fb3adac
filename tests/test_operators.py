"""Tests for generic DataFrame operators, including code paths for large or skewed tables."""

import math
import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import NAN, in_order, collect_sorted_rows
from tests.plans import physical_plan
from trackside.errors import BadDataError, MissingInputError
from trackside.operators.columns import (
    column_names,
    require_columns,
    create_small_df,
    union_by_name,
    with_padded_codes,
    without_nan,
)
from trackside.operators.dedup import first_per_key, last_per_key, most_complete_per_key
from trackside.operators.joins import join_many_to_one, lookup_join
from trackside.operators.nearest import nearest_points
from trackside.operators.ordering import (
    sort_rows,
    with_dense_rank,
    with_neighbours,
    with_exclusive_prefix_sum,
)
from trackside.operators.profile import profile_tables
from trackside.operators.regression import least_squares, product_sums
from trackside.operators.rollup import roll_up, roll_up_latest
from trackside.operators.similarity import containment_join, similarity_join
from trackside.operators.skew import find_hot_keys, allow_skew_split

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {
    "spark.trackside.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_require_columns_reports_all_missing_columns(spark):
    df = spark.range(1)
    with pytest.raises(MissingInputError, match="left lacks a, b; right lacks c"):
        require_columns({"left": (df, ["id", "a", "b"]), "right": (df, ["c"])})


def test_headers_map_to_unique_column_names():
    names = column_names(
        ["dep", "DEP", "x", "X", "", "id"], {"DEP": "dep"}, reserved=["id"]
    )
    assert names == ["dep_", "dep", "x", "X_", "_", "id_"]


def test_normalization_skips_missing_columns_and_keeps_unknown_columns(spark):
    df = spark.createDataFrame([("1.0", NAN)], "code string, `a.b` double")
    assert collect_sorted_rows(
        without_nan(with_padded_codes(df, {"code": 2, "absent": 5}))
    ) == [("01", None)]


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    full_df = create_small_df(spark, [(1, 2)], "a int, b int")
    partial_df = create_small_df(spark, [(3,)], "b int")
    assert collect_sorted_rows(
        union_by_name([full_df, partial_df, full_df.select("b", "a")])
    ) == [(1, 2), (1, 2), (None, 3)]


def test_sort_rows_orders_by_code_point_with_nulls_last(spark):
    df = create_small_df(spark, [("é",), (None,), ("a",), ("Z",)], "name string")
    assert [row.name for row in sort_rows(df, ["name"]).collect()] == [
        "Z",
        "a",
        "é",
        None,
    ]


@pytest.mark.parametrize("kind", ["double", "string"])
@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(
    spark, kind, partitions
):
    rows = [
        ("k", 1, None, None),
        ("k", 2, 2.0, None),
        ("k", 3, None, 3.0),
        ("j", 9, 9.0, 9.0),
    ]
    df = create_small_df(spark, rows, "key string, place int, a double, b double")
    df = df.withColumn("a", F.col("a").cast(kind)).repartition(partitions)

    def collect_retained_rows(result):
        return collect_sorted_rows(
            result.filter("key = 'k'").selectExpr("place", "double(a)", "b")
        )

    assert collect_retained_rows(first_per_key(df, ["key"], ["place"])) == [
        (1, None, None)
    ]
    assert collect_retained_rows(last_per_key(df, ["key"], ["place"])) == [
        (3, None, 3.0)
    ]
    assert collect_retained_rows(
        most_complete_per_key(df, ["key"], ["a", "b"], ["place"])
    ) == [(2, 2.0, None)]


def test_duplicate_lookup_key_raises_even_if_unused(spark):
    df = create_small_df(spark, [("a",), ("a",), (None,)], "key string")
    lookup = [("a", 1), (None, 2), (None, 3), ("unused", 4), ("unused", 5)]
    lookup = create_small_df(spark, lookup, "key string, value int")
    with pytest.raises(BadDataError, match="unused"):
        join_many_to_one(df, lookup, ["key"])
    joined_df = join_many_to_one(df, lookup.filter("value < 5"), ["key"])
    assert collect_sorted_rows(joined_df) == [("a", 1), ("a", 1), (None, None)]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have key 0, and a lookup of the even keys."""
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id DIV 2) AS key", "id"
    )
    return df, spark.range(5_000).groupBy(F.expr("2 * id AS key")).count()


def largest_task_share(joined_df) -> float:
    arrow_table = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert (arrow_table.num_rows, arrow_table["count"].null_count) == (20_000, 5_000)
    return np.bincount(arrow_table["task"]).max() / arrow_table.num_rows


def test_small_lookup_is_broadcast(skewed):
    joined_df = lookup_join(*skewed, ["key"])
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)
    assert largest_task_share(joined_df) == 1 / 8


def test_large_lookup_allows_aqe_to_split_skewed_partition(skewed, configure):
    df, lookup_df = skewed
    configure(NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(df.join(allow_skew_split(lookup_df), "key", "left")) < 0.2
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.2


def test_hot_key_is_salted_when_aqe_is_disabled(skewed, configure):
    configure(NO_BROADCAST | {"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.enabled": "false"})
    assert largest_task_share(lookup_join(*skewed, ["key"])) < 0.2


def test_find_hot_keys_detects_keys_above_threshold(skewed):
    df, _ = skewed
    assert find_hot_keys(df, ["key"]) is None
    hot_df = df.filter(find_hot_keys(df, ["key"], min_hot_rows=1_000))
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(0,)]


def test_dense_rank_and_prefix_sum_are_global_across_range_partitions(spark, configure):
    configure(NO_COALESCING)
    rng = random.Random(1)
    amounts = [rng.randint(0, 60) for _ in range(300)]
    df = create_small_df(
        spark, list(enumerate(amounts)), "place int, amount bigint"
    ).repartition(3)
    expected_ranks = {
        amount: rank for rank, amount in enumerate(sorted(set(amounts)), start=1)
    }
    ranked_rows = collect_sorted_rows(with_dense_rank(df, ["amount"], "rank"))
    assert [rank for *_, rank in ranked_rows] == [
        expected_ranks[amount] for amount in amounts
    ]
    prefix_sum_rows = collect_sorted_rows(
        with_exclusive_prefix_sum(df, ["place"], "amount", "before")
    )
    assert [prefix_sum for *_, prefix_sum in prefix_sum_rows] == list(
        accumulate(amounts[:-1], initial=0)
    )


@pytest.mark.parametrize("hot", [None, "key < 2"])
def test_with_neighbours_is_unaffected_by_hot_key_splitting(spark, configure, hot):
    configure(NO_COALESCING)
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, 3]), n, rng.choice([None, n])) for n in range(200)
    ]
    expected = []
    for _, group in groupby(in_order(rows), lambda row: row[0]):
        group = list(group)
        padded_values = [None, *((value,) for *_, value in group), None]
        expected += [
            (*row, i + 1, padded_values[i], padded_values[i + 2])
            for i, row in enumerate(group)
        ]
    df = create_small_df(spark, rows, "key int, n int, value int")
    result = with_neighbours(df, ["key"], ["n"], ["value"], hot and F.expr(hot))
    assert collect_sorted_rows(result) == expected


def test_roll_up_handles_all_null_groups(spark):
    df = create_small_df(
        spark, [(1, None), (2, 0.1), (2, 0.2), (2, -0.3)], "key int, value double"
    )
    aggregations = {agg_name: agg_name for agg_name in ["mean", "sum", "min", "max"]}
    result = roll_up(
        df.withColumns(dict.fromkeys(aggregations, F.col("value"))),
        ["key"],
        aggregations,
    )
    assert collect_sorted_rows(result) == [
        (1, None, 0.0, None, None),
        (2, 0.0, 0.0, -0.3, 0.2),
    ]


def test_sum_is_bitwise_identical_regardless_of_row_order_or_superseded_rows(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 5) for _ in range(200)]
    rows = [
        (series, rng.choice([None, time_step]), 2, value)
        for series in range(30)
        for time_step, value in enumerate(rng.sample(values, len(values)))
    ]
    superseded_rows = [
        (series, time_step, 1, 99.0)
        for series, time_step, *_ in rows
        if time_step is not None
    ]
    schema = "series int, moment int, version int, value double"
    aggregations = {"value": "sum"}
    all_versions_df = create_small_df(
        spark, rows + superseded_rows, schema
    ).repartition(3)
    latest_df = all_versions_df.filter("version = 2")

    def collect_distinct_totals(result) -> list[float]:
        return list({total for _, total in result.collect()})

    assert len(collect_distinct_totals(latest_df.groupBy("series").sum("value"))) > 1
    baseline_totals = collect_distinct_totals(
        roll_up(latest_df, ["series"], aggregations)
    )
    latest_totals_df = roll_up_latest(
        all_versions_df, ["series"], aggregations, contested="moment", version="version"
    )
    assert (
        collect_distinct_totals(latest_totals_df)
        == baseline_totals
        == [pytest.approx(math.fsum(values), rel=1e-15)]
    )


def test_profile_tables_handles_empty_table(spark):
    profile_df = profile_tables({"t": create_small_df(spark, [], "b string, a double")})
    assert collect_sorted_rows(profile_df) == [
        ("t", "a", 0, 2, 0, 1),
        ("t", "b", 0, 2, 0, 2),
    ]


def test_least_squares_handles_constant_and_collinear_columns(spark):
    df = spark.range(50).selectExpr(
        "id AS x", "id AS same", "7.1D AS fixed", "3 + 2 * id AS y"
    )
    sums = df.agg(product_sums(["x", "same", "fixed"], "y")).first()[0]
    assert least_squares(sums) == pytest.approx([3, 1, 1, 0])


@pytest.fixture(scope="module")
def token_sets():
    rng = random.Random(5)
    sizes = [0, 1, 2, 2, 3, 4, 5, 6, 8, 12, 20, 30, 45, 60, 90]

    def sample_token_set() -> frozenset:
        size = rng.choice(sizes)
        return frozenset(map(str, rng.sample(range(size * 3 // 2 + 1), size)))

    return [sample_token_set() for _ in range(120)], [
        sample_token_set() for _ in range(150)
    ]


def to_dataframes(spark, sides):
    schema = "key int, tokens array<string>"
    return [
        create_small_df(spark, list(enumerate(map(list, side))), schema)
        for side in sides
    ]


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.3, 999), (0.5, 3), (0.8, 999), (1.0, 999)]
)
def test_similarity_join_matches_brute_force(spark, token_sets, threshold, block_size):
    expected = [
        (i, j, len(a & b) / len(a | b))
        for i, a in enumerate(token_sets[0])
        for j, b in enumerate(token_sets[1])
        if a and len(a & b) / len(a | b) >= threshold
    ]
    assert (
        collect_sorted_rows(
            similarity_join(*to_dataframes(spark, token_sets), threshold, block_size)
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [999, 9])
def test_containment_join_matches_brute_force(spark, token_sets, block_size):
    expected = [
        (i, j)
        for i, a in enumerate(token_sets[0])
        for j, b in enumerate(token_sets[1])
        if a and b and (a <= b or b <= a)
    ]
    assert (
        collect_sorted_rows(
            containment_join(*to_dataframes(spark, token_sets), block_size)
        )
        == expected
    )


def test_nearest_points_is_exact_in_dense_clusters_and_near_pole_and_antimeridian(
    spark,
):
    rng = random.Random(7)

    def generate_points() -> list[tuple]:
        dense_points = [(rng.gauss(45, 0.02), rng.gauss(1, 0.02)) for _ in range(80)]
        sparse_points = [(rng.gauss(45, 0.7), rng.gauss(1, 0.9)) for _ in range(40)]
        polar_points = [
            (rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(10)
        ]
        antimeridian_points = [
            (rng.random(), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        ]
        return [*dense_points, *sparse_points, *polar_points, *antimeridian_points]

    query_points = [*generate_points(), (0.0, 0.0), (-60.0, 0.0), (5.0, 180.0)]
    candidates = [
        *generate_points(),
        (0.0, 0.1),
        (0.0, -0.1),
        (0.1, 0.0),
        (5.0, -179.9),
    ]
    expected = {}
    for query_point in query_points:
        distance_km, nearest = min(
            (round(brute_force.great_circle_km(query_point, p), 8), p)
            for p in candidates
        )
        if distance_km <= 50:
            expected[query_point] = (*nearest, pytest.approx(distance_km, abs=1e-7))
    schema = "latitude double, longitude double"
    input_dfs = [
        create_small_df(spark, side * 2, schema) for side in (query_points, candidates)
    ]
    result = nearest_points(*input_dfs, max_km=50, points_per_cube=8).collect()
    assert len(result) == len(expected)
    assert {row[:2]: row[2:] for row in result} == expected
