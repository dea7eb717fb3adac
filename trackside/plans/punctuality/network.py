"""Graph analysis of the route network, using raw station labels as nodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.graph import (
    symmetrize_edges,
    connected_components,
    page_rank,
    shortest_paths,
)
from trackside.operators.joins import lookup_join
from trackside.plans.punctuality.records import load_records
from trackside.sources.scratch import store


def _journey_edges(records: DataFrame) -> DataFrame:
    edges = records.withColumnsRenamed({"gare_depart": "src", "gare_arrivee": "dst"})
    return edges.filter("src != dst")


def find_networks(records: DataFrame) -> DataFrame:
    """Assign each node to its connected component, identified by the component's smallest label."""
    edges = store(
        symmetrize_edges(_journey_edges(records).select("src", "dst").distinct())
    )
    components = connected_components(edges)
    networks = components.groupBy("component").agg(
        F.min("node").alias("network_id"), F.count("*").alias("network_size")
    )
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("n_neighbours")
    )
    return lookup_join(
        components.join(degrees, "node"), networks, ["component"]
    ).select(
        F.col("node").alias("station_label"),
        "network_id",
        "network_size",
        "n_neighbours",
    )


def travel_times_from_hub(records: DataFrame) -> DataFrame:
    """Compute shortest paths by journey time from the departure station with the most records."""
    journeys = _journey_edges(records).filter("journey_min > 0")
    edges = journeys.groupBy("src", "dst").agg(F.min("journey_min").alias("length"))
    record_counts = journeys.groupBy("src").agg(
        F.count_distinct("record_id").alias("n_records")
    )
    hub = (
        record_counts.orderBy(F.desc("n_records"), "src")
        .limit(1)
        .selectExpr("src AS node")
    )
    return shortest_paths(edges, hub).toDF("station_label", "total_min", "n_legs")


def traffic_rank(records: DataFrame) -> DataFrame:
    """Run PageRank over the routes, weighting each by its maximum ``trains_planned``."""
    scheduled = _journey_edges(records).filter("trains_planned > 0")
    edges = scheduled.groupBy("src", "dst").agg(F.max("trains_planned").alias("weight"))
    return page_rank(edges).toDF("station_label", "importance")


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route graph's connected components; small ones are isolated lines or bad labels."""
    return find_networks(load_records(spark, folder))


def hub_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest travel times from the busiest station, with no transfer penalty."""
    return travel_times_from_hub(load_records(spark, folder))


def station_traffic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's PageRank in the route network, weighted by planned trains."""
    return traffic_rank(load_records(spark, folder))
