"""Graph analytics on rides: the route graph between places and the customer-driver graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.graphs import (
    connected_components,
    page_rank,
    shortest_distances,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.results import first_or_default
from tallyhouse.sources.scratch import materialize


def build_route_edges(rides: DataFrame) -> DataFrame:
    """Return ride count and minimum distance per directed edge, excluding self-loops and non-positive distances."""
    return (
        rides.filter((col("source") != col("destination")) & (col("distance") > 0))
        .groupBy("source", col("destination").alias("target"))
        .agg(count("*").alias("ride_count"), F.min("distance").alias("shortest_km"))
    )


def find_shortest_routes(rides: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the shortest path length, ``route_km``, from ``origin`` to each reachable ``place``.

    ``origin`` defaults to the place with the most pickups.
    """
    edges = materialize(build_route_edges(rides))
    if origin is None:
        pickups = edges.groupBy("source").agg(F.sum("ride_count").alias("pickups"))
        origin = first_or_default(
            top_n(pickups, 1, "pickups", ties=["source"]).select("source")
        )
    return shortest_distances(edges, "shortest_km", origin).select(
        col("node").alias("place"),
        lit(origin).cast("string").alias("origin"),
        col("distance").alias("route_km"),
    )


def compute_place_pagerank(rides: DataFrame) -> DataFrame:
    """Compute each place's PageRank: the share of time a random walk weighted by ride count spends there."""
    return page_rank(materialize(build_route_edges(rides)), "ride_count").toDF(
        "place", "importance"
    )


def find_regular_rider_components(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Assign each regular customer to a connected component of the customer-driver graph.

    An edge links a customer and a driver who share at least ``min_rides`` distinct rides. ``circle_id`` is the
    component's minimum customer id. Each driver is represented by their minimum linked customer id, so the graph
    has only customer nodes and avoids generating all pairs of a driver's customers.
    """
    edges = materialize(
        rides.filter(all_not_null("customerid", "driverid", "rideid"))
        .groupBy("customerid", "driverid")
        .agg(count_distinct("rideid").alias("shared_rides"))
        .filter(col("shared_rides") >= min_rides)
    )
    driver_nodes = edges.groupBy("driverid").agg(F.min("customerid").alias("node"))
    members = connected_components(
        lookup_join(edges, driver_nodes, "driverid"), "customerid", "node"
    )
    driver_counts = driver_nodes.groupBy("node").agg(count("*").alias("anchored"))
    members = materialize(members.join(driver_counts, "node", "left"))

    component_sizes = members.groupBy("component").agg(
        count("*").alias("customer_count"), F.sum("anchored").alias("driver_count")
    )
    return lookup_join(members, component_sizes, "component").select(
        col("node").alias("customerid"),
        col("component").alias("circle_id"),
        "customer_count",
        "driver_count",
    )
