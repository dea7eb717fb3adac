"""Time series analysis of route punctuality.

Inputs are reduced to one row per route and month before any window is applied, so a route's
window size is bounded by the number of months, regardless of its record count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackside.functions.dates import month_number
from trackside.functions.missing import all_not_null
from trackside.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from trackside.plans.punctuality.records import (
    current_records,
    load_records,
    operated_records,
    aggregate_train_counts,
    with_month,
)
from trackside.schemas import CAUSE_PERCENTAGE_COLUMNS, ROUTE_KEYS, ROUTE_MONTH_KEYS


def route_months(records: DataFrame) -> DataFrame:
    """Aggregate train counts and the late rate by route and month across all services."""
    return aggregate_train_counts(
        operated_records(records), [*ROUTE_KEYS, "month_start"]
    )


def worst_routes(
    monthly: DataFrame, top_n: int = 10, min_trains: int = 30
) -> DataFrame:
    """Rank each month's least punctual routes. Each task keeps its top N before the shuffle."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("late_rate"), F.desc("trains_ran"), *ROUTE_KEYS
    )
    return (
        monthly.filter(F.col("trains_ran") >= min_trains)
        .withColumn("late_rank", F.row_number().over(rank_window))
        .filter(F.col("late_rank") <= top_n)
        .select(
            "month_start",
            "late_rank",
            *ROUTE_KEYS,
            "trains_ran",
            "late_arrivals",
            "late_rate",
        )
    )


def late_trends(monthly: DataFrame) -> DataFrame:
    """Compute lagged and rolling late rates. Window frames use calendar months, not rows."""
    route_window = Window.partitionBy(ROUTE_KEYS).orderBy("month_number")
    year_window = route_window.rangeBetween(-11, 0)
    rolling_rate = F.sum("late_arrivals").over(year_window) / F.sum("trains_ran").over(
        year_window
    )

    def lag_rate(months: int) -> Column:
        return F.max("late_rate").over(route_window.rangeBetween(-months, -months))

    return monthly.withColumn("month_number", month_number("month_start")).select(
        *ROUTE_KEYS,
        "month_start",
        "trains_ran",
        "late_rate",
        lag_rate(1).alias("rate_month_before"),
        lag_rate(12).alias("rate_year_before"),
        rolling_rate.alias("rate_12_months"),
        F.count("*").over(year_window).alias("n_months"),
    )


def late_rate_outliers(monthly: DataFrame, min_months: int = 12) -> DataFrame:
    """Score each late rate's deviation from the route median, in median absolute deviations."""
    route_window = Window.partitionBy(ROUTE_KEYS)
    deviation = F.col("late_rate") - F.col("median_rate")
    mad = F.col("spread")
    return (
        monthly.select(*ROUTE_KEYS, "month_start", "late_rate")
        .withColumns(
            {
                "n_months": F.count("*").over(route_window),
                "median_rate": F.median("late_rate").over(route_window),
            }
        )
        .filter(F.col("n_months") >= min_months)
        .withColumn("spread", F.median(F.abs(deviation)).over(route_window))
        .withColumn(
            "outlier_score",
            F.when(mad >= ZERO_TOLERANCE, snap_to_zero(deviation / mad)),
        )
        .drop("n_months")
    )


def reporting_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing months between consecutive reports for each service and route."""
    keys = ["service", *ROUTE_KEYS]
    reported = (
        with_month(records)
        .filter(all_not_null(*ROUTE_MONTH_KEYS))
        .select(ROUTE_MONTH_KEYS)
        .distinct()
    )
    route_window = Window.partitionBy(*ROUTE_KEYS, "service").orderBy("month_start")
    next_reported_month = F.lead("month_start").over(route_window)
    gaps = reported.withColumn("resumed", next_reported_month).select(
        *keys,
        F.add_months("month_start", 1).alias("first_month"),
        F.add_months("resumed", -1).alias("last_month"),
        (month_number("resumed") - month_number("month_start") - 1).alias("n_months"),
    )
    return gaps.filter("n_months > 0")


def cause_shares(records: DataFrame) -> DataFrame:
    """Derive late trains by cause per departure station and year from reported percentages."""
    in_range = " AND ".join(
        f"{name} BETWEEN 0 AND 100" for name in CAUSE_PERCENTAGE_COLUMNS
    )
    current = current_records(records, ["late_arrivals", *CAUSE_PERCENTAGE_COLUMNS])
    causes = {name.removeprefix("pct_"): name for name in CAUSE_PERCENTAGE_COLUMNS}
    station_year_keys = ["gare_depart", "report_year"]
    return (
        current.filter(f"late_arrivals > 0 AND {in_range}")
        .groupBy("gare_depart", F.year("month_start").alias("report_year"))
        .agg(
            *(
                F.expr(f"sum(late_arrivals * {pct} / 100)").alias(c)
                for c, pct in causes.items()
            )
        )
        .withColumn("all_causes", sum(map(F.col, causes)))
        .unpivot(
            [*station_year_keys, "all_causes"], list(causes), "cause", "late_trains"
        )
        .withColumn("cause_share", F.try_divide("late_trains", "all_causes"))
        .drop("all_causes")
    )


def worst_routes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's ten least punctual routes among those that ran at least 30 trains."""
    return worst_routes(route_months(load_records(spark, folder)))


def route_late_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's late rate with its prior-month, prior-year and rolling 12-month rates."""
    return late_trends(route_months(load_records(spark, folder)))


def route_delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return an outlier score for each route and month that is robust to extreme months."""
    return late_rate_outliers(route_months(load_records(spark, folder)))


def route_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month ranges for which an active route has no published records."""
    return reporting_gaps(load_records(spark, folder))


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and share of late trains by cause for each station and year."""
    return cause_shares(load_records(spark, folder))
