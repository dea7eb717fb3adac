"""Tests for the models, using exact fits, holdout accuracy and synthetic data with known effects."""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import read_rows, collect_sorted_rows, table
from tests.comparing import assert_same_table, run_sql_definition
from trackside import queries
from trackside.functions.text import trigrams
from trackside.operators.columns import create_small_df
from trackside.operators.regression import panel_slopes
from trackside.operators.similarity import similarity_candidates
from trackside.plans.models.climate import CLIMATE_FEATURES
from trackside.plans.models.forecast import forecast_late_rates
from trackside.plans.models.label_linking import link_labels
from trackside.plans.models.weather_delay import (
    TEST_FROM,
    attribute_delays,
    classify_disruption,
    unexplained_cancellations,
)
from trackside.plans.punctuality.records import load_records
from trackside.plans.punctuality.routes import route_months
from trackside.plans.stations.matching import (
    catalogue_entries,
    load_entries,
    load_label_rules,
    load_labels,
    matchable_labels,
)
from trackside.schemas import ROUTE_KEYS

WEATHER_COLUMNS = [
    "temperature_2m_max",
    "precipitation_sum",
    "snowfall_sum",
    "wind_gusts_10m_max",
]


def test_regression_matches_ordinary_least_squares(spark, tables):
    expected = {}
    for service, cases in (
        run_sql_definition("weather_cases", tables).to_pandas().groupby("service")
    ):
        design_matrix = np.column_stack([np.ones(len(cases)), cases[WEATHER_COLUMNS]])
        late_rate = (cases["late_arrivals"] / cases["ran"]).to_numpy()
        is_train = (cases["month_start"] < TEST_FROM).to_numpy()
        if is_train.sum() >= 30:
            coefficients = np.linalg.lstsq(
                design_matrix[is_train], late_rate[is_train]
            )[0]
            rmse = np.sqrt(
                np.mean(
                    (design_matrix[~is_train] @ coefficients - late_rate[~is_train])
                    ** 2
                )
            )
            expected[service] = pytest.approx(
                (is_train.sum(), (~is_train).sum(), *coefficients, rmse), rel=1e-7
            )
    result = queries.weather_delay_regression(spark, tables).collect()
    assert expected and {row[0]: row[1:] for row in result} == expected


def test_classifier_meets_auc_threshold_on_holdout_months(spark, sample):
    result = queries.disrupted_month_classifier(spark, sample).toArrow().to_pandas()
    cases = run_sql_definition("weather_cases", sample).to_pandas()
    holdout = cases[cases["month_start"] >= TEST_FROM]
    expected_labels = zip(
        holdout["record_id"], 5 * holdout["late_arrivals"] >= holdout["ran"]
    )
    assert sorted(zip(result["record_id"], result["is_disrupted"])) == sorted(
        expected_labels
    )
    assert result["probability"].between(0, 1).all()
    positive_ranks = result["probability"].rank()[result["is_disrupted"]]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(result) - len(positive_ranks)
    )
    assert roc_auc >= 0.7


def test_forecast_outperforms_naive_baseline(spark, sample):
    result = queries.route_late_forecast(spark, sample).toArrow().to_pandas()
    months = (
        run_sql_definition("route_months", sample)
        .to_pandas()
        .sort_values("month_start")
    )
    months["last_rate"] = months.groupby(ROUTE_KEYS)["late_rate"].shift()
    expected = months[
        (months.groupby(ROUTE_KEYS).cumcount() >= 12)
        & (months["month_start"] >= TEST_FROM)
    ]
    columns = [*ROUTE_KEYS, "month_start", "late_rate", "last_rate"]
    assert sorted(result[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
    assert result["forecast_rate"].between(0, 1).all()
    mae = (
        result[["forecast_rate", "last_rate"]]
        .sub(result["late_rate"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_rate"] <= 0.9 * mae["last_rate"]


def test_forecast_has_no_leakage_from_current_or_future_months(spark, sample):
    monthly_df = route_months(load_records(spark, sample))
    all_late = F.expr("IF(month_start >= '2024-06-01', trains_ran, late_arrivals)")
    perturbed_df = monthly_df.withColumn("late_arrivals", all_late)
    perturbed_df = perturbed_df.withColumn(
        "late_rate", F.expr("late_arrivals / trains_ran")
    )

    def forecast_through_june(df) -> list[float]:
        forecasts_df = forecast_late_rates(df).where("month_start <= '2024-06-01'")
        return [
            row[-1]
            for row in collect_sorted_rows(
                forecasts_df, *ROUTE_KEYS, "month_start", "forecast_rate"
            )
        ]

    assert forecast_through_june(perturbed_df) == pytest.approx(
        forecast_through_june(monthly_df), abs=1e-10
    )


def test_climate_zones_form_compact_clusters(spark, sample):
    result = queries.climate_zones(spark, sample).toArrow()
    assert_same_table(
        result.drop_columns("zone_id"), run_sql_definition("climates", sample)
    )
    zones = result["zone_id"].to_numpy()
    features = result.to_pandas()[list(CLIMATE_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(zones) == set(range(5))
    centroids = np.array([scaled[zones == zone].mean(axis=0) for zone in range(5)])
    nearest_zones = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_zones == zones).mean() >= 0.95
    assert ((scaled - centroids[zones]) ** 2).sum() <= 0.5 * (scaled**2).sum()


def test_misspelled_holdout_labels_link_to_correct_stations(spark, sample):
    stations = run_sql_definition("stations_clean", sample).to_pandas()
    unique_stations = stations.drop_duplicates("gare_depart", keep=False)
    ground_truth = sorted(unique_stations.itertuples(index=False))[::2]
    # Synthetic misspellings, using patterns the model is not trained on.
    typo_generators = [
        lambda label: f"{label} (NORD)",
        lambda label: label + label[-1],
        lambda label: label[:2] + "H" + label[2:],
    ]
    misspellings = {
        label: typo_generators[i % 3](label.strip())
        for i, (label, *_) in enumerate(ground_truth)
    }
    records_df = load_records(spark, sample).replace(misspellings, subset=ROUTE_KEYS)
    labels_df = matchable_labels(records_df, load_label_rules(spark, sample))
    result = link_labels(records_df, labels_df, load_entries(spark, sample))
    links = {row.gare_depart: row for row in result.collect()}

    predictions = [links[misspellings[label]] for label, *_ in ground_truth]
    is_correct = [
        (link.latitude, link.longitude) == station[1:]
        for link, station in zip(predictions, ground_truth)
    ]
    assert len(is_correct) >= 20 and np.mean(is_correct) >= 0.85
    assert np.median([link.confidence or 0.0 for link in predictions]) > 0.5
    assert (links["1.5"].problem, links["1.5"].src_pos) == ("unmatched", None)


def test_candidate_pair_count_grows_at_most_linearly(spark, sample):
    def count_candidates(scale: str) -> int:
        folder = str(Path(sample).with_name(scale))
        names_df = load_entries(spark, folder).select("gare_clean").dropna()
        unmatched_df = load_labels(spark, folder).join(names_df, "gare_clean", "anti")
        key_dfs = (
            df.selectExpr("gare_clean AS key").distinct()
            for df in (unmatched_df, names_df)
        )
        token_dfs = (df.withColumn("tokens", trigrams(F.col("key"))) for df in key_dfs)
        return similarity_candidates(*token_dfs, threshold=0.5).count()

    assert count_candidates("sf0.1") <= 10 * count_candidates("sf0.01")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duplicate_station_names_are_disambiguated_by_location(spark, sample, scale):
    folder = str(Path(sample).with_name(scale))
    rng = random.Random(4)
    labels_df = load_labels(spark, folder)
    entries_df = load_entries(spark, folder)
    unique_df = entries_df.join(
        entries_df.groupBy("gare_clean").count().where("count = 1"), "gare_clean"
    )
    matched_df = labels_df.join(
        unique_df.where("latitude BETWEEN 40 AND 52").dropna(), "gare_clean"
    )
    stations = matched_df.orderBy("src_pos", "gare_depart").collect()
    sampled_stations = stations[::3]
    gares = read_rows(folder, "gares")
    # Add a synthetic entry with the same name, located at another station's coordinates.
    for i, station in enumerate(sampled_stations, 1):
        other_station = rng.choice(
            [row for row in stations if row.latitude != station.latitude]
        )
        gares.append((-i, station.nom_gare, None, other_station.position_geographique))
    entries_df = catalogue_entries(table(spark, "gares", gares))
    links_df = link_labels(load_records(spark, folder), labels_df, entries_df)
    src_pos_by_label = dict(
        collect_sorted_rows(
            links_df.where("problem = 'ambiguous' AND places_learnt"),
            "gare_depart",
            "src_pos",
        )
    )
    is_correct = [
        src_pos_by_label[station.gare_depart] == station.src_pos
        for station in sampled_stations
    ]
    assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.8


@pytest.fixture
def simulated(spark):
    """Simulate route-months where each centimetre of snow makes 1% of trains late.

    Other weather has no effect. Route, season and a strike act as confounders: the snowiest
    routes have the highest baseline late rates, and winter adds delays regardless of snow.
    """
    rng, rows = random.Random(9), []
    for route in range(30):
        for month in (
            date(2022 + offset // 12, offset % 12 + 1, 1) for offset in range(36)
        ):
            is_winter = month.month in (1, 2, 12)
            is_strike = month == date(2023, 1, 1)
            snow = rng.uniform(0, route / 3) * is_winter + 5 * is_strike
            late_rate = 0.003 * route + 0.05 * is_winter + 0.2 * is_strike + 0.01 * snow
            trains_ran = 6_000 if is_strike else 10_000
            late_arrivals = int(trains_ran * (late_rate + rng.uniform(0, 0.004)))
            weather = rng.uniform(0, 40), rng.uniform(0, 99), snow, rng.uniform(20, 120)
            metrics = (
                10_000,
                10_000 - trains_ran,
                trains_ran,
                late_arrivals,
                late_arrivals / trains_ran,
            )
            rows.append(
                (len(rows), "Nuit", f"S{route}", "T", month, *metrics, *weather)
            )
    return create_small_df(
        spark,
        rows,
        "record_id bigint, service string, gare_depart string, gare_arrivee string, "
        "month_start date, trains_planned bigint, trains_cancelled bigint, trains_ran bigint, "
        "late_arrivals bigint, late_rate double, "
        + ", ".join(f"{column} double" for column in WEATHER_COLUMNS),
    )


def test_weather_attribution_controls_for_confounders(simulated):
    expected_late = simulated.selectExpr(
        "sum(trains_ran * snowfall_sum / 100)"
    ).first()[0]
    result = attribute_delays(simulated).toArrow().to_pandas()
    assert len(result) == 30 * 3
    assert result["late_by_snow"].sum() == pytest.approx(expected_late, rel=0.03)
    assert result["late_by_weather"].sum() == pytest.approx(expected_late, rel=0.1)
    assert result["weather_share"].between(0, 1).all()


@pytest.mark.parametrize("pause", [0, 5], ids=["connected", "in two eras"])
def test_panel_slopes_are_exact_for_unbalanced_panels(spark, pause):
    rng, rows = random.Random(2), []
    for route in range(60):
        first_month = route // 2 + pause * (route >= 30)
        for month in range(first_month, first_month + 3):
            snow, rain = month + rng.random(), rng.random()
            rate = 0.01 * snow + 0.02 * month - 0.01 * route + rng.gauss(0, 0.001)
            day = date(2022 + month // 12, month % 12 + 1, 1)
            weight = rng.randint(1, 900)
            rows.append((route, day, snow, rain, float(month % 5), rate, weight))
    schema = "route int, day date, snow double, rain double, season double, rate double, weight int"
    panel_df = create_small_df(spark, rows, schema)
    slopes = panel_slopes(
        panel_df, ["snow", "rain", "season"], "rate", ["route"], "day", "weight"
    )

    routes, days, snow, rain, _, rate, weight = map(np.array, zip(*rows))
    design_matrix = np.column_stack(
        [
            snow,
            rain,
            *(factor[:, None] == np.unique(factor) for factor in (routes, days)),
        ]
    )
    coefficients = np.linalg.lstsq(
        design_matrix * np.sqrt(weight)[:, None], rate * np.sqrt(weight)
    )[0]
    assert list(slopes.values()) == pytest.approx([*coefficients[:2], 0.0], abs=1e-10)


def test_months_without_weather_are_counted_but_not_attributed(simulated):
    missing_condition = (
        "gare_depart = 'S0' OR (gare_depart = 'S1' AND month(month_start) > 3)"
    )
    result = attribute_delays(
        simulated.withColumn(
            WEATHER_COLUMNS[2], F.expr(f"IF({missing_condition}, NULL, snowfall_sum)")
        )
    )
    result = result.withColumn("is_attributed", F.isnotnull("late_by_weather"))
    first_year_df = result.where("gare_depart IN ('S0', 'S1') AND report_year = 2022")
    assert result.count() == 30 * 3
    assert collect_sorted_rows(
        first_year_df, "n_months", "trains_ran", "n_months_covered", "is_attributed"
    ) == [
        (12, 120_000, 0, False),
        (12, 120_000, 3, True),
    ]


def test_every_route_year_has_an_attribution_row(spark, sample):
    route_years = route_months(load_records(spark, sample)).groupBy(
        *ROUTE_KEYS, F.year("month_start")
    )
    result = queries.weather_attributed_delays(spark, sample)
    assert collect_sorted_rows(
        result, *ROUTE_KEYS, "report_year", "trains_ran"
    ) == collect_sorted_rows(route_years.sum("trains_ran"))


def test_unexplained_cancellations_flags_strike_but_not_blizzard(simulated):
    snowfall = F.expr("snowfall_sum + IF(month_start = DATE '2024-02-01', 80, 0)")
    cancellations = F.expr("trains_cancelled + 100 + bigint(50 * snowfall_sum)")
    cases_df = simulated.withColumn("snowfall_sum", snowfall).withColumn(
        "trains_cancelled", cancellations
    )
    result = unexplained_cancellations(cases_df)
    assert collect_sorted_rows(result, "month_start", "n_routes_hit") == [
        (date(2023, 1, 1), 30)
    ]


def test_classifier_has_no_leakage_from_holdout_labels(simulated):
    perturbed_outcome = F.expr("IF(year(month_start) = 2024, 0, late_arrivals)")

    def predict_probabilities(df) -> list[float]:
        return [row[-1] for row in collect_sorted_rows(classify_disruption(df))]

    perturbed_df = simulated.withColumn("late_arrivals", perturbed_outcome)
    assert predict_probabilities(perturbed_df) == pytest.approx(
        predict_probabilities(simulated), abs=1e-6
    )


def test_attributed_delays_never_exceed_late_arrivals(spark, awkward):
    result = queries.weather_attributed_delays(spark, awkward).toArrow().to_pandas()
    assert len(result) and not result.duplicated([*ROUTE_KEYS, "report_year"]).any()
    assert (result["late_by_weather"].isna() == (result["n_months_covered"] == 0)).all()
    covered = result[result["n_months_covered"] > 0]
    assert (
        covered["late_by_weather"]
        .between(0, covered["late_arrivals_covered"] + 1e-9)
        .all()
    )


def test_only_unmatched_and_ambiguous_labels_are_linked(spark, awkward):
    links = collect_sorted_rows(
        queries.label_match_model(spark, awkward), "gare_depart", "problem", "nom_gare"
    )
    report = run_sql_definition("label_match_report", awkward).to_pylist()
    match_statuses = sorted((row["gare_depart"], row["verdict"]) for row in report)
    unresolved = [
        (label, status)
        for label, status in match_statuses
        if status in ("unmatched", "ambiguous")
    ]
    assert [link[:2] for link in links] == unresolved
    assert {
        ("JUMELLE", "ambiguous", "Jumelle"),
        ("JUMELLES", "unmatched", "Jumelle"),
    } < set(links)
    assert ("PERDUE", "unmatched", None) in links
