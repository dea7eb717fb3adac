"""Example-based tests of the core business rules, small enough to verify by hand."""

from datetime import date

import pytest

from tests.building import (
    DEFAULT_POSITION,
    NAN,
    make_record,
    make_response,
    collect_sorted_rows,
    table,
    write_tables,
)
from trackside import queries
from trackside.errors import BadDataError
from trackside.operators.columns import create_small_df
from trackside.plans.punctuality.records import date_range, reported_span
from trackside.plans.stations.geography import code_repairs
from trackside.plans.weather.monthly import build_station_weather
from trackside.plans.weather.responses import validate_responses


def build_monthly_weather(spark, positions: list[tuple], responses: list[dict]):
    """Build monthly weather for January and February 2024 for station A at the given positions."""
    schema = "gare_depart string, latitude double, longitude double"
    stations_df = create_small_df(
        spark, [("A", *coords) for coords in positions], schema
    )
    records_df = table(
        spark,
        "regularite_liaisons",
        [make_record(1, "2024-01"), make_record(2, "2024-02")],
    )
    return build_station_weather(
        stations_df, records_df, table(spark, "weather_packed", responses)
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write tables with synthetic places, coordinates and codes, and return their directory."""
    labels = [
        "CAPITALE",
        "CAPITALE",
        "NIMAS",
        "DEUX RIVES",
        "SANS POSITION",
        "HORS CODE",
        "PERDUE",
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        regularite_liaisons=[
            make_record(i, depart=label)
            for i, label in enumerate([*labels, "AILLEURS", "0", None])
        ],
        station_aliases=[("CAPITALE", "Grande Gare")],
        foreign_labels=[("AILLEURS",)],
        gares=[
            (1, "Grande-Gare", None, "48.8, 2.4", "1033.0"),
            (2, "Nîmas", None, "43.8,4.4", "30189"),
            (3, "Deux-Rives", None, "45.0,1.0", "30189"),
            (4, "Deux Rives", None, "45.5,1.5", "30189"),
            (5, "Sans Position", None, "inconnue", "30189"),
            (6, "Hors Code", None, "47.0,3.0", "99999"),
            (7, "Ailleurs", None, "46.2,6.1", None),
        ],
        communes=[
            (0, "COM", "01033", None, None),
            (1, "COM", "1033", "1", "99"),
            (3, "COM", "30189", "34", "76"),
            (2, "COM", "30189", "30", "76"),
        ],
        departements=[
            (0, "1", "Premier", "84", "Est"),
            (2, "30", "Doublon", "99", "Ouest"),
            (1, "30", "Garrigue", "76", "Sud"),
        ],
    )


def test_match_report_classifies_each_label(spark, network):
    assert collect_sorted_rows(
        queries.label_match_report(spark, network), "gare_depart", "verdict"
    ) == [
        ("0", "numeric"),
        ("AILLEURS", "foreign"),
        ("CAPITALE", "resolved"),
        ("DEUX RIVES", "ambiguous"),
        ("HORS CODE", "no_geography"),
        ("NIMAS", "resolved"),
        ("PERDUE", "unmatched"),
        ("SANS POSITION", "no_position"),
    ]


def test_info_geo_uses_top_ranked_commune_and_first_department(spark, network):
    assert collect_sorted_rows(queries.info_geo(spark, network)) == [
        ("CAPITALE", 48.8, 2.4, "01033", "01", "Premier", "84", "Est"),
        ("DEUX RIVES", 45.0, 1.0, "30189", "30", "Garrigue", "76", "Sud"),
        ("DEUX RIVES", 45.5, 1.5, "30189", "30", "Garrigue", "76", "Sud"),
        ("NIMAS", 43.8, 4.4, "30189", "30", "Garrigue", "76", "Sud"),
    ]


def test_code_repairs_skips_missing_columns(spark):
    departments_df = table(spark, "departements", [(0, "1")]).drop("code_region")
    stations_df = table(spark, "gares", [(0, "Nîmas")]).drop("code_commune")
    repairs_df = code_repairs({"gares": stations_df, "departements": departments_df})
    assert collect_sorted_rows(repairs_df) == [
        ("departements.code_departement", 0, "1", "01")
    ]


def test_date_range_spans_earliest_date_to_end_of_last_month(spark):
    periods = ["2024-01-15", "2024-02", "2024-02", "soon", None]
    records_df = table(
        spark, "regularite_liaisons", [make_record(1, period) for period in periods]
    )
    assert collect_sorted_rows(date_range(records_df)) == [
        ("2024-01-15", "2024-02-29", 3, 1, 1)
    ]
    assert reported_span(records_df.filter("periode IS NULL"), strict=True) == (
        None,
        None,
    )
    with pytest.raises(BadDataError, match="soon"):
        date_range(records_df, strict=True)


def test_monthly_weather_uses_per_measure_aggregations_and_local_dates(spark):
    response = make_response(1, date(2024, 1, 30), [2.0, 4.0, NAN, None])
    assert collect_sorted_rows(
        build_monthly_weather(spark, [DEFAULT_POSITION], [response])
    ) == [
        ("A", date(2024, 1, 1), 3.0, 4.0, 2.0, 6.0, 6.0, 6.0, 4.0, 4.0, 3.0),
        ("A", date(2024, 2, 1), None, None, None, 0.0, 0.0, 0.0, None, None, None),
    ]


def test_monthly_weather_is_not_summed_across_station_positions(spark):
    other_position = (45.5, 1.5)
    start = date(2024, 1, 30)
    responses = [
        make_response(1, start, [0.1, 0.2, 1.0]),
        make_response(2, start, [0.1, 0.2, 5.0], other_position),
    ]
    weather_df = build_monthly_weather(
        spark, [DEFAULT_POSITION, other_position], responses
    )
    assert [
        rain for (rain,) in collect_sorted_rows(weather_df, "rain_sum")
    ] == pytest.approx([0.3, 1.0, 5.0])


def test_strict_validation_reports_response_with_mismatched_array_lengths(spark):
    invalid_response = make_response(42, date(2024, 1, 1), [1.0, 2.0], rain_sum=[1.0])
    with pytest.raises(BadDataError, match="Response 42"):
        validate_responses(
            table(spark, "weather_packed", [invalid_response]), strict=True
        )
