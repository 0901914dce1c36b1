"""Plan stock transfers by road from overstocked to understocked stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.graph import shortest_paths
from tillhouse.operators.joins import lookup_join, with_group_aggregates


def build_road_network(stores: DataFrame) -> DataFrame:
    """Return road edges in both directions between distinct known stores, weighted by the minimum listed minutes."""
    edges = stores.select("store_id", F.inline("roads")).filter(
        "minutes IS NOT NULL AND to_store <> store_id"
    )
    valid_edges = lookup_join(
        edges,
        stores.select(F.col("store_id").alias("to_store")),
        "to_store",
        "left_semi",
    )
    bidirectional = valid_edges.selectExpr(
        "stack(2, store_id, to_store, to_store, store_id) AS (src, dst)", "minutes"
    )
    return bidirectional.groupBy("src", "dst").agg(F.min("minutes").alias("weight"))


def find_transfer_routes(stores: DataFrame, max_roads: int = 3) -> DataFrame:
    """List the overstocked stores within ``max_roads`` hops of each understocked store, and choose one as the source.

    Each handover adds labour cost, so routes are ranked by hop count, then travel time. ``ambiguous`` flags store pairs
    with several minimum-hop routes. An unreachable store gets a single row with a null source.
    """
    nodes = stores.withColumnRenamed("store_id", "node")
    understocked = nodes.filter("short_cases > 0").select("node")
    overstocked = nodes.filter("surplus_cases > 0").select("node")
    paths = shortest_paths(
        build_road_network(stores), understocked, overstocked, max_roads
    )
    routes = paths.filter("hops > 0").select(
        F.col("start").alias("to_store"),
        F.col("node").alias("from_store"),
        "hops",
        F.col("weight").alias("minutes"),
        (F.col("paths") > 1).alias("ambiguous"),
    )
    best_source = F.min(F.struct("hops", "minutes", "from_store"))["from_store"].alias(
        "best"
    )
    reachable = with_group_aggregates(routes, ["to_store"], best_source).withColumn(
        "chosen", F.expr("from_store = best")
    )
    unreachable = understocked.toDF("to_store").join(
        routes.select("to_store").distinct(), "to_store", "left_anti"
    )
    return (
        reachable.drop("best")
        .unionByName(unreachable, allowMissingColumns=True)
        .fillna(False)
    )
