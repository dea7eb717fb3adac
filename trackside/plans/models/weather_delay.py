"""Model the effect of departure station weather on delays and cancellations."""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.missing import all_not_null
from trackside.operators.joins import lookup_join
from trackside.operators.regression import (
    fit_log_odds,
    least_squares,
    panel_slopes,
    product_sums,
    root_mean_squared_error,
)
from trackside.plans.punctuality.records import (
    current_records,
    load_records,
    operated_records,
)
from trackside.plans.punctuality.routes import route_months
from trackside.plans.weather.monthly import (
    load_station_weather,
    average_by_station_month,
)
from trackside.schemas import ROUTE_KEYS, STATION_MONTH_KEYS
from trackside.sources.scratch import store, materialize_with_metrics

TEST_FROM = date(2024, 1, 1)

# The monthly measure for each kind of weather, and the threshold above which it is adverse.
WEATHER_THRESHOLDS = {
    "heat": ("temperature_2m_max", 25.0),
    "rain": ("precipitation_sum", 0.0),
    "snow": ("snowfall_sum", 0.0),
    "gust": ("wind_gusts_10m_max", 40.0),
}
_MEASURES = [measure for measure, _ in WEATHER_THRESHOLDS.values()]

# A route's history outweighs the network's average once it has this many trains.
_PRIOR_TRAINS = 100
# A route is flagged if its weather-adjusted cancel rate exceeds its median by more than this.
UNEXPLAINED_CANCEL_RATE = 0.05


def with_weather_measures(
    df: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the four weather measures by station and month, where all four are non-null."""
    complete_weather = (
        average_by_station_month(weather)
        .select(*STATION_MONTH_KEYS, *_MEASURES)
        .dropna()
    )
    return lookup_join(df, complete_weather, STATION_MONTH_KEYS, how)


def _excess_over_threshold(kind: str) -> Column:
    measure, threshold = WEATHER_THRESHOLDS[kind]
    return F.when(F.col(measure) < threshold, 0.0).otherwise(F.col(measure) - threshold)


def fit_by_service(
    records: DataFrame, test_from: date = TEST_FROM, min_rows: int = 30
) -> DataFrame:
    """Fit an OLS regression of the late rate on the four measures per service, in a single pass."""
    is_test = f"month_start >= DATE '{test_from}'"
    coef_names = ["intercept", *(f"coef_{kind}" for kind in WEATHER_THRESHOLDS)]

    @F.pandas_udf(", ".join(f"{name} double" for name in [*coef_names, "test_rmse"]))
    def solve(train: pd.Series, test: pd.Series) -> pd.DataFrame:
        fits = zip(map(least_squares, train), test, strict=True)
        rows = [(*coefs, root_mean_squared_error(sums, coefs)) for coefs, sums in fits]
        return pd.DataFrame(rows, columns=[*coef_names, "test_rmse"], dtype=float)

    sums = (
        records.withColumn("late_rate", F.col("late_arrivals") / F.col("trains_ran"))
        .groupBy("service")
        .agg(
            F.count_if(~F.expr(is_test)).alias("n_train"),
            F.count_if(F.expr(is_test)).alias("n_test"),
            product_sums(_MEASURES, "late_rate", f"NOT {is_test}").alias("train"),
            product_sums(_MEASURES, "late_rate", is_test).alias("test"),
        )
    )
    fitted = sums.where(F.col("n_train") >= min_rows).withColumn(
        "fit", solve("train", "test")
    )
    return fitted.select("service", "n_train", "n_test", "fit.*")


def classify_disruption(records: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Predict the probability that at least 20% of trains are late for each test-period record.

    Uses logistic regression on the month's weather, the season and the route's history before
    ``test_from``. Each training month is excluded from its own history to avoid target leakage.
    """
    is_train = F.col("month_start") < F.lit(test_from)
    route_window = Window.partitionBy(*ROUTE_KEYS, "service")

    def leave_one_out_sum(name: str) -> Column:
        train_value = F.when(is_train, F.col(name)).otherwise(0)
        return F.sum(train_value).over(route_window) - train_value

    history_columns = {
        "past_late": leave_one_out_sum("late_arrivals"),
        "past_ran": leave_one_out_sum("trains_ran") + _PRIOR_TRAINS,
    }
    month_angle = F.radians(F.month("month_start") * 30)
    features = [
        F.sqrt(F.col("past_late") / F.col("past_ran")),
        _PRIOR_TRAINS / F.col("past_ran"),
        F.log("past_ran"),
        F.sin(month_angle),
        F.cos(month_angle),
        # tanh keeps outlier readings from dominating the fit.
        *(F.tanh(_excess_over_threshold(kind) / 200) for kind in WEATHER_THRESHOLDS),
    ]
    examples, metrics = materialize_with_metrics(
        records.withColumns(history_columns).select(
            "record_id",
            is_train.alias("is_past"),
            F.expr("late_arrivals * 5BD >= trains_ran").alias("is_disrupted"),
            F.array(features).alias("features"),
        ),
        n_past=F.count_if("is_past"),
    )
    train = examples.where("is_past").withColumn(
        "label", F.col("is_disrupted").cast("double")
    )
    log_odds = fit_log_odds(train) if metrics["n_past"] else F.lit(0.0)
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.where("NOT is_past").select(
        "record_id", "is_disrupted", probability
    )


def attribute_delays(monthly: DataFrame) -> DataFrame:
    """Estimate the late arrivals attributable to weather per route and year.

    The late rate is regressed on each weather measure's excess over its threshold, weighted by
    train count. Route and calendar month fixed effects keep poorly performing routes, seasonality
    and strikes from being attributed to weather.

    Every route-year has a row. The attribution and ``weather_share`` cover only the
    ``n_months_covered`` months with weather data, and are null if there are none.
    """
    count_columns = ["trains_ran", "late_arrivals"]
    panel = _with_weather_excesses(
        monthly, *ROUTE_KEYS, "month_start", *count_columns, "late_rate"
    )
    effects = _estimate_weather_effects(panel, "late_rate", ROUTE_KEYS, "trains_ran")
    attributed = {
        kind: effect * F.col("trains_ran") for kind, effect in effects.items()
    }
    # Cap the attributed total at the actual number of late arrivals.
    scale = F.least(F.try_divide("late_arrivals", sum(attributed.values())), F.lit(1.0))
    totals_by_kind = {
        f"late_by_{kind}": F.sum(n_late * scale) for kind, n_late in attributed.items()
    }
    return (
        panel.groupBy(*ROUTE_KEYS, F.year("month_start").alias("report_year"))
        .agg(
            F.count("*").alias("n_months"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_if("is_covered").alias("n_months_covered"),
            F.expr("sum(IF(is_covered, late_arrivals, 0)) AS late_arrivals_covered"),
            *(total.alias(name) for name, total in totals_by_kind.items()),
        )
        .withColumn("late_by_weather", sum(map(F.col, totals_by_kind)))
        .withColumn(
            "weather_share", F.try_divide("late_by_weather", "late_arrivals_covered")
        )
    )


def unexplained_cancellations(records: DataFrame) -> DataFrame:
    """Find months in which most of a service's routes had more cancellations than weather explains.

    As for delays, the weather effect is estimated from variation between routes within a month.
    Routes without weather data are imputed with that month's mean effect. Each route's residual
    cancel rate is then compared with its own median.
    """
    entity_keys = ["service", *ROUTE_KEYS]
    count_columns = ["trains_planned", "trains_cancelled"]
    rates = records.withColumn(
        "cancel_rate", F.col("trains_cancelled") / F.col("trains_planned")
    )
    panel = _with_weather_excesses(
        rates, *entity_keys, "month_start", *count_columns, "cancel_rate"
    )
    effect = sum(
        _estimate_weather_effects(
            panel, "cancel_rate", entity_keys, "trains_planned"
        ).values()
    )
    mean_effects = panel.groupBy("month_start").agg(
        F.avg(effect).alias("typical_effect")
    )
    weather_rate = F.least(
        F.coalesce(effect, "typical_effect", F.lit(0.0)), "cancel_rate"
    )
    residual = F.col("cancel_rate") - weather_rate
    is_affected = (
        residual - F.median(residual).over(Window.partitionBy(entity_keys))
        > UNEXPLAINED_CANCEL_RATE
    )
    flagged = lookup_join(panel, mean_effects, ["month_start"]).withColumn(
        "is_hit", is_affected
    )
    totals = flagged.groupBy("service", "month_start").agg(
        F.count("*").alias("n_routes"),
        F.count_if("is_hit").alias("n_routes_hit"),
        F.sum("trains_cancelled").alias("trains_cancelled"),
        (F.sum("trains_cancelled") / F.sum("trains_planned")).alias("cancel_rate"),
        F.sum(weather_rate * F.col("trains_planned")).alias("cancelled_by_weather"),
    )
    return totals.where("2 * n_routes_hit > n_routes")


def _with_weather_excesses(df: DataFrame, *columns: str) -> DataFrame:
    excesses = (_excess_over_threshold(kind).alias(kind) for kind in WEATHER_THRESHOLDS)
    return store(
        df.select(*columns, *excesses, all_not_null(*_MEASURES).alias("is_covered"))
    )


def _estimate_weather_effects(
    panel: DataFrame, rate_col: str, entity_keys: Sequence[str], weight_col: str
) -> dict[str, Column]:
    """Estimate the effect of each kind of weather on ``rate_col``, clipping negative slopes to zero."""
    covered = panel.where("is_covered")
    slopes = panel_slopes(
        covered,
        list(WEATHER_THRESHOLDS),
        rate_col,
        entity_keys,
        "month_start",
        weight_col,
    )
    return {kind: F.col(kind) * max(0.0, slope) for kind, slope in slopes.items()}


def _load_cases(spark: SparkSession, folder: str) -> DataFrame:
    operated = operated_records(load_records(spark, folder))
    return with_weather_measures(operated, load_station_weather(spark, folder))


def weather_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each service's late rate on heat, rain, snow and wind, and evaluate on later months."""
    return fit_by_service(_load_cases(spark, folder))


def disrupted_month_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict severe disruption in later route-months with a model trained on earlier ones."""
    return classify_disruption(_load_cases(spark, folder))


def weather_attributed_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of late arrivals caused by weather per route and year."""
    monthly = route_months(load_records(spark, folder))
    return attribute_delays(
        with_weather_measures(monthly, load_station_weather(spark, folder), "left")
    )


def strike_months(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely strike months, which should be treated separately in comparisons over time."""
    valid_records = current_records(load_records(spark, folder)).where(
        "trains_planned > 0 AND trains_cancelled BETWEEN 0 AND trains_planned"
    )
    weather = load_station_weather(spark, folder)
    return unexplained_cancellations(
        with_weather_measures(valid_records, weather, "left")
    )
