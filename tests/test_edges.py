"""Boundary tests for query rules, with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.building import (
    DEFAULT_POSITION,
    NAN,
    make_reading,
    make_record,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trackside import queries

# Synthetic reference data: stations A and B are in different departments of the same region.
GEO_TABLES = {
    "gares": [(1, "A", None, "45, 1", "01001"), (2, "B", None, "46, 1", "02001")],
    "communes": [
        {"src_pos": n, "com": f"0{n}001", "dep": f"0{n}", "reg": "84"} for n in (1, 2)
    ],
    "departements": [
        (1, "01", "One", "84", "Region"),
        (2, "02", "Two", "84", "Region"),
    ],
}


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_gap_fill_interpolates_only_gaps_up_to_three_days(run):
    values = {1: NAN, 2: 0.0, 4: None, 6: 8.0, 11: 1.0}
    readings = [make_reading(day, january(day), value) for day, value in values.items()]
    result = run(queries.weather_gap_fill, weather_daily=readings)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "obs_day", "temperature_2m_mean", "fill_state"
        )
    ] == [
        (None, "missing"),
        (0.0, "observed"),
        *[(value, "interpolated") for value in (2.0, 4.0, 6.0)],
        (8.0, "observed"),
        *[(None, "missing")] * 4,
        (1.0, "observed"),
    ]


def test_rolling_window_spans_seven_calendar_days(run):
    values = [(1, 99.0), (1, 1.0), (7, 2.0), (8, 4.0), (20, NAN)]
    readings = [
        make_reading(n, january(day), value) for n, (day, value) in enumerate(values)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            run(queries.rolling_weather_week, weather_daily=readings)
        )
    ] == [
        (january(1), 1, 1.0, 1.0, 1.0),
        (january(7), 2, 3.0, 2.0, 1.0),
        (january(8), 2, 6.0, 4.0, 2.0),
        (january(20), 1, 0.0, None, None),
    ]


def test_heat_spell_spans_months_and_responses(run):
    responses = [
        make_response(1, january(27), [31.0, 31.0, 29.9, 30.0, 33.0]),
        make_response(2, date(2024, 2, 1), [30.0, None, 35.0, 35.0, 35.0]),
        make_response(3, date(2024, 2, 4), [20.0]),
    ]
    result = run(queries.heat_spells, weather_packed=responses)
    assert collect_sorted_rows(result) == [
        (*DEFAULT_POSITION, january(30), date(2024, 2, 1), 3, 33.0)
    ]


def test_backfill_includes_only_days_not_covered_by_valid_responses(run):
    responses = [
        make_response(1, date(2023, 12, 30), [None] * 4),
        make_response(2, january(4), [1.0] * 27),
        make_response(3, january(31), [1.0], rain_sum=[]),
    ]
    tables = {
        "regularite_liaisons": [make_record(1), make_record(2, depart="B")],
        "weather_packed": responses,
    }
    result = run(queries.weather_backfill_ranges, **tables, **GEO_TABLES)
    assert collect_sorted_rows(
        result, "gare_depart", "first_day", "last_day", "n_days"
    ) == [
        ("A", january(3), january(3), 1),
        ("A", january(31), january(31), 1),
        ("B", january(1), january(31), 31),
    ]


def test_fetch_requests_batch_at_most_ten_distinct_positions(run):
    stations = [(n, f"S{n}", None, f"{min(n, 10)}, 1") for n in range(12)]
    records = [make_record(n, depart=f"S{n}") for n in range(12)]
    result = run(
        queries.weather_fetch_requests, gares=stations, regularite_liaisons=records
    )
    assert collect_sorted_rows(result) == [
        (january(1), january(31), 1 + n // 10, n, 1) for n in range(11)
    ]


def test_archive_takes_precedence_over_feed_even_when_null(run):
    responses = [
        make_response(1, january(30), [1.0, 2.0]),
        make_response(2, january(31), [NAN]),
    ]
    responses.append(make_response(3, january(10), [3.0, 4.0], step=2 * 86_400))
    days = [january(11), january(12), january(31), date(2024, 2, 1), date(2024, 2, 1)]
    readings = [make_reading(n, day, float(n)) for n, day in enumerate(days, 5)]
    result = run(
        queries.weather_archive_merge, weather_packed=responses, weather_daily=readings
    )
    assert collect_sorted_rows(
        result, "obs_day", "origin", "origin_id", "rain_sum"
    ) == [
        (january(10), "archive", 3, 3.0),
        (january(11), "feed", 5, 5.0),
        (january(12), "archive", 3, 4.0),
        (january(30), "archive", 1, 1.0),
        (january(31), "archive", 2, None),
        (date(2024, 2, 1), "feed", 9, 9.0),
    ]


def test_drift_counts_only_days_with_values_in_both_sources(run):
    readings = [
        make_reading(n, january(n), value)
        for n, value in enumerate([13.0, 9.0, 5.0, 5.0], 1)
    ]
    responses = [make_response(1, january(1), [10.0, 10.0, None])]
    result = run(
        queries.feed_archive_drift, weather_packed=responses, weather_daily=readings
    )
    rain_df = result.filter("measure_name = 'rain_sum'")
    assert collect_sorted_rows(
        rain_df, "n_days", "bias", "mean_error", "worst_error"
    ) == [(2, 1.0, 2.0, 3.0)]


def test_missing_months_do_not_extend_trend_windows(run):
    late_by_month = {"2023-01": 10, "2023-02": 20, "2023-04": 30, "2024-01": 40}
    records = [
        make_record(n, month, late_arrivals=n) for month, n in late_by_month.items()
    ]
    result = run(queries.route_late_trends, regularite_liaisons=records)
    assert [row[4:] for row in collect_sorted_rows(result)] == [
        (0.1, None, None, 0.1, 1),
        (0.2, 0.1, None, 0.15, 2),
        (0.3, None, None, 0.2, 3),
        (0.4, None, 0.1, 0.3, 3),
    ]


def test_outlier_score_requires_twelve_months_and_nonzero_spread(run):
    late_by_destination = {
        "B": [10] * 6 + [20] * 5 + [90],
        "FLAT": [10] * 11 + [90],
        "SHORT": [10] * 11,
    }
    records = [
        make_record(
            100 * route_index + month,
            f"2024-{month:02d}",
            arrivee=destination,
            late_arrivals=late_count,
        )
        for route_index, (destination, late_counts) in enumerate(
            late_by_destination.items()
        )
        for month, late_count in enumerate(late_counts, 1)
    ]
    result = run(queries.route_delay_outliers, regularite_liaisons=records)
    assert result.count() == 24
    assert collect_sorted_rows(
        result.filter("late_rate = 0.9"), "median_rate", "spread", "outlier_score"
    ) == [
        (0.1, 0.0, None),
        pytest.approx((0.15, 0.05, 15.0)),
    ]


def test_territory_rollup_includes_unknown_territory(run):
    records = [
        make_record(1, late_arrivals=99),
        make_record(2),
        make_record(3, depart="B", late_arrivals=30),
    ]
    records += [
        make_record(4, depart="X", late_arrivals=50),
        make_record(5, depart="Y", late_arrivals=101),
    ]
    result = run(
        queries.territory_punctuality_totals, regularite_liaisons=records, **GEO_TABLES
    )
    assert collect_sorted_rows(
        result, "area_level", "code_region", "code_departement", "late_rate"
    ) == [
        ("department", "84", "01", 0.1),
        ("department", "84", "02", 0.3),
        ("department", "unknown", "unknown", 0.5),
        ("network", "all", "all", 0.3),
        ("region", "84", "all", 0.2),
        ("region", "unknown", "all", 0.5),
    ]


def test_mart_averages_weather_across_positions_without_double_counting_trains(run):
    result = run(
        queries.station_month_mart,
        **GEO_TABLES
        | {"gares": [*GEO_TABLES["gares"], (3, "A", None, "47, 1", "02001")]},
        regularite_liaisons=[
            make_record(1),
            make_record(2, depart="X", trains_cancelled=100, late_arrivals=0),
        ],
        weather_packed=[
            make_response(1, january(1), [1.0, 1.0]),
            make_response(2, january(1), [6.0], (47, 1)),
        ],
    )
    columns = [
        "trains_planned",
        "cancel_rate",
        "late_rate",
        "code_departement",
        "precipitation_sum",
    ]
    assert collect_sorted_rows(result, *columns) == [
        (100, 0.0, 0.1, "01", 4.0),
        (100, 1.0, None, None, None),
    ]


def test_publication_delay_is_measured_from_month_end(run):
    publications = [("B", 1), ("C", 5), ("B", 20), ("B", 21)]
    records = [
        make_record(n, arrivee=destination, published_at=datetime(2024, 2, day, 23))
        for n, (destination, day) in enumerate(publications)
    ]
    result = run(queries.publication_delays, regularite_liaisons=[*records, records[1]])
    assert collect_sorted_rows(result) == [("National", january(1), 2, 1, 3.0, 5, 21)]


def test_speed_check_classifies_routes_and_flags_suspect_stations(run):
    positions = [("FAR", "455, 1"), ("NIL", "46, 1"), ("NIL", "0, 0"), ("TWO", "46, 1")]
    positions += [("TWO", "47, 1"), ("FAST", "46, 1"), ("SLOW", "46, 1")]
    stations = [
        *GEO_TABLES["gares"],
        *((n, name, None, coords) for n, (name, coords) in enumerate(positions, 3)),
    ]
    # One degree of latitude is 111.2 km, which takes 20.8 minutes at the maximum speed.
    journey_minutes = {
        "B": 21,
        "FAR": 60,
        "FAST": 20,
        "GONE": 60,
        "NIL": 60,
        "SLOW": None,
        "TWO": 60,
    }
    records = [
        make_record(n, arrivee=name, journey_min=journey_minutes[name])
        for n, name in enumerate(journey_minutes)
    ]
    result = run(queries.route_speed_check, gares=stations, regularite_liaisons=records)
    assert collect_sorted_rows(result, "gare_arrivee", "verdict", "suspect") == [
        ("B", "ok", None),
        ("FAR", "off_globe", "FAR"),
        ("FAST", "too_fast", None),
        ("GONE", "unplaced", "GONE"),
        ("NIL", "zero_position", "NIL"),
        ("SLOW", "untimed", None),
        ("TWO", "ambiguous", "TWO"),
    ]


def test_each_record_is_stored_as_clean_or_quarantined(spark, tmp_path):
    valid_record = make_record(1, late_arrivals=100, remarks="kept whole")
    records = [
        valid_record,
        valid_record,
        make_record(2, late_arrivals=101),
        make_record(3, "2024-13", None),
    ]
    data_dir = write_tables(tmp_path, regularite_liaisons=records)
    result = queries.punctuality_rule_violations(spark, data_dir, data_dir)
    assert collect_sorted_rows(result) == [
        (2, "late_over_ran"),
        (3, "bad_month"),
        (3, "no_label"),
    ]
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/checked_records"),
        "record_id",
        "status",
        "remarks",
    )
    assert stored_rows == [
        (1, "clean", "kept whole"),
        (2, "quarantine", None),
        (3, "quarantine", None),
    ]
