"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.plans import physical_plan, capture_write_plans
from trackside import queries
from trackside.plans.weather.coverage import merge_sources
from trackside.plans.weather.feed import load_readings
from trackside.plans.weather.responses import explode_all_steps, load_responses


def test_matching_prunes_records_scan_to_one_column(spark, awkward):
    plan = physical_plan(queries.info_geo(spark, awkward))
    assert plan.count("regularite_liaisons.parquet") == 1
    assert "ReadSchema: struct<gare_depart:string>" in plan


def test_matched_and_unmatched_labels_share_one_records_scan(spark, awkward):
    result = queries.station_reference(spark, awkward)
    result.collect()
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("regularite_liaisons.parquet") == 1


def test_date_range_filter_is_pushed_down_to_feed_scan(spark, awkward):
    plan = physical_plan(queries.station_daily_weather(spark, awkward))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(obs_day,2023-01-15\)", plan)


def test_top_routes_limit_is_applied_before_shuffle(spark, awkward):
    plan = physical_plan(queries.worst_routes_by_month(spark, awkward))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    "name", ["normalize_names", "normalize_codes", "parse_positions"]
)
def test_cleaning_needs_no_shuffle(spark, awkward, name):
    assert "Exchange" not in physical_plan(getattr(queries, name)(spark, awkward))


def test_monthly_weather_scans_archive_once(spark, awkward):
    plan = physical_plan(queries.weather_anomalies(spark, awkward))
    assert plan.count("weather_packed.parquet") == 1


def test_merge_does_not_shuffle_non_overlapping_archive_days(spark, awkward):
    merged_df = merge_sources(
        load_responses(spark, awkward), load_readings(spark, awkward)
    )
    plan_above_first_scan = physical_plan(merged_df).partition(
        "weather_packed.parquet"
    )[0]
    assert (
        "posexplode" in plan_above_first_scan
        and "Exchange" not in plan_above_first_scan
    )


def test_only_replayed_responses_are_shuffled(spark, awkward):
    plan = physical_plan(explode_all_steps(load_responses(spark, awkward)))
    assert "Exchange" not in plan.partition("weather_packed.parquet")[0]


def test_each_hop_joins_frontier_without_shuffling_edges(spark, awkward):
    with capture_write_plans() as plans:
        queries.hub_travel_times(spark, awkward)
    hop_plans = [plan for plan in plans if "is_held" in plan]
    assert hop_plans and all(
        plan.count("Exchange hashpartitioning") == 1 for plan in hop_plans
    )


def test_extract_stage_scans_landed_files_once_across_writes(spark, awkward):
    with capture_write_plans() as plans:
        queries.extract_raw_tables(spark, awkward)
    assert sum(plan.count("landed_files.parquet") for plan in plans) == 1


def test_mart_matches_labels_once(spark, awkward):
    with capture_write_plans() as plans:
        queries.station_month_mart(spark, awkward)
    assert sum(plan.count("station_aliases.parquet") for plan in plans) == 1
