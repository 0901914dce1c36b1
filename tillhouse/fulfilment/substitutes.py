"""Find and evaluate substitutes for out-of-stock products."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import divide_down, as_long
from tillhouse.operators.as_of import neighbours_by_value
from tillhouse.operators.graph import count_walks, shortest_paths
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.nearest import (
    TILE_ITEMS,
    DistanceFunction,
    Metric,
    nearest,
    assign_range_cells,
)
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import materialize

# Distance weights, where one point equals a one-cent difference in price per 100 g.
OTHER_CATEGORY_PENALTY = 1000
ORGANIC_MISMATCH_PENALTY = 50
GRAMS_PER_POINT = 10


class ProductDistance(Metric):
    """Distance between products based on category, organic status, unit price and pack size.

    Each index cell is summarised by the min/max range of each feature. A single product is a range of one value, so
    the same formula gives both exact distances and lower bounds.
    """

    features = ("category", "organic", "unit_price", "pack_g")

    def distances_to(self, items: pd.DataFrame) -> DistanceFunction:
        return self._to_ranges(items, items)

    def index(
        self, items: DataFrame, num_cells: int
    ) -> tuple[DataFrame, DistanceFunction]:
        indexed_items = assign_range_cells(items, self.features, num_cells)
        min_max_exprs = [
            F.struct(*(agg_fn(name).alias(name) for name in self.features))
            for agg_fn in (F.min, F.max)
        ]
        cell_ranges = indexed_items.groupBy("cell").agg(*min_max_exprs).toArrow()
        non_empty_cells = cell_ranges["cell"].to_numpy()
        mins, maxs = (
            pd.DataFrame(column.to_pylist()) for column in cell_ranges.columns[1:]
        )
        distance_fn = self._to_ranges(mins, maxs)
        # A cell that mixes categories or organic statuses spans all prices, so its lower bound is loose. Distances are
        # integers, so subtracting 0.5 from homogeneous cells ranks them first without widening any search.
        tie_breaker = (
            0.5 * (mins == maxs)[["category", "organic"]].all(axis=1).to_numpy()
        )

        def compute_lower_bounds(queries: pd.DataFrame) -> np.ndarray:
            lower_bounds = np.full((len(queries), num_cells), np.inf)
            lower_bounds[:, non_empty_cells] = distance_fn(queries) - tie_breaker
            return lower_bounds

        return indexed_items, compute_lower_bounds

    @staticmethod
    def _to_ranges(mins: pd.DataFrame, maxs: pd.DataFrame) -> DistanceFunction:
        categories = np.unique(np.concatenate([mins["category"], maxs["category"]]))

        def encode_features(pdf: pd.DataFrame) -> np.ndarray:
            # Encode known categories as odd numbers and unseen ones as the even numbers in between to preserve order.
            category_codes = np.searchsorted(
                categories, pdf["category"], "left"
            ) + np.searchsorted(categories, pdf["category"], "right")
            return np.array(
                [category_codes, pdf["organic"], pdf["unit_price"], pdf["pack_g"]],
                dtype=np.int64,
            )

        encoded_mins = encode_features(mins)
        encoded_maxs = encode_features(maxs)

        def compute_distances(queries: pd.DataFrame) -> np.ndarray:
            category_diff, organic_diff, price_diff, grams_diff = (
                np.abs(values.clip(lower, upper) - values)
                for values, lower, upper in zip(
                    encode_features(queries)[:, :, None], encoded_mins, encoded_maxs
                )
            )
            penalties = (
                OTHER_CATEGORY_PENALTY * (category_diff > 0)
                + ORGANIC_MISMATCH_PENALTY * organic_diff
            )
            return (penalties + price_diff + grams_diff // GRAMS_PER_POINT).astype(
                float
            )

        return compute_distances


def find_nearest_in_stock(
    products: DataFrame, k: int = 2, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find the ``k`` nearest in-stock neighbours of each out-of-stock product across the whole catalog."""
    valid_products = (
        products.where("pack_g > 0")
        .dropna(subset=["category", "organic"])
        .withColumn("unit_price", divide_down(100 * as_long("price_cents"), "pack_g"))
    )
    out_of_stock = valid_products.where("NOT in_stock").select(
        F.col("sku").alias("query"), *ProductDistance.features
    )
    in_stock = valid_products.where("in_stock").select(
        F.col("sku").alias("item"), *ProductDistance.features
    )
    return nearest(
        out_of_stock, in_stock, ProductDistance(), k, tile_items=tile_items
    ).select(
        F.col("query").alias("oos_sku"),
        F.col("position").alias("choice"),
        F.col("item").alias("sub_sku"),
        F.col("distance").cast("long").alias("score"),
    )


def evaluate_substitutes(products: DataFrame) -> DataFrame:
    """Classify each listed substitute of an out-of-stock product as ``accept``, ``reject`` or ``ask_customer``.

    A substitute is rejected if it adds an allergen or is a different kind of product. It is accepted if it has the same
    kind and variant, is within 20% in size and costs at most 20% more. All other cases, including those undecidable
    because of null attributes, are referred to the customer.
    """
    attributes = F.struct(
        "kind",
        "variant",
        "allergens",
        as_long("pack_g").alias("grams"),
        as_long("price_cents").alias("cents"),
    )
    candidates = products.where("NOT in_stock").select(
        "sku",
        attributes.alias("ordered"),
        F.explode(F.array_distinct("substitutes")).alias("sub_sku"),
    )
    offered = products.select(
        F.col("sku").alias("sub_sku"), attributes.alias("offered")
    )
    verdict_sql = """
        CASE WHEN new_allergen OR offered.kind <> ordered.kind THEN 'reject'
             WHEN NOT new_allergen AND offered.kind = ordered.kind AND offered.variant = ordered.variant
                  AND ordered.grams > 0 AND 5 * abs(offered.grams - ordered.grams) <= ordered.grams
                  AND 5 * offered.cents <= 6 * ordered.cents THEN 'accept'
             ELSE 'ask_customer' END"""
    added_allergens = F.array_except(
        F.array_compact("offered.allergens"), "ordered.allergens"
    )
    return (
        lookup_join(candidates.where("sub_sku <> sku"), offered, "sub_sku", "inner")
        .withColumn("new_allergen", F.array_size(added_allergens) > 0)
        .select("sku", "sub_sku", "new_allergen", F.expr(verdict_sql).alias("verdict"))
    )


def _substitute_edges(products: DataFrame) -> DataFrame:
    edges = products.select(
        F.col("sku").alias("src"),
        F.explode(F.array_distinct("substitutes")).alias("dst"),
    )
    return lookup_join(
        edges, products.select(F.col("sku").alias("dst")), "dst", "left_semi"
    )


def _out_of_stock_nodes(products: DataFrame) -> DataFrame:
    return products.where("NOT in_stock").select(F.col("sku").alias("node"))


def count_chains(products: DataFrame, max_hops: int = 3) -> DataFrame:
    """Count the substitution chains from each out-of-stock product, distinguishing those that contain cycles."""
    walks = count_walks(
        _substitute_edges(products), _out_of_stock_nodes(products), max_hops
    )
    chain_counts = walks.withColumnsRenamed({"start": "src_sku", "node": "dst_sku"})
    return lookup_join(
        chain_counts,
        products.selectExpr("sku AS dst_sku", "in_stock AS dst_in_stock"),
        "dst_sku",
    )


def find_chain_offers(products: DataFrame, max_hops: int = 3) -> DataFrame:
    """Find the best in-stock substitute for each out-of-stock product, by fewest hops and then closest price.

    The traversal stops at the nearest nodes that have an in-stock substitute. The last hop is a lookup by price rather
    than an edge expansion, so a long adjacency list reachable from many products is read only once.
    """
    sources = _out_of_stock_nodes(products)
    edges = _substitute_edges(products)
    in_stock = products.where("in_stock").selectExpr("sku AS dst", "price_cents")
    in_stock_edges = lookup_join(edges, in_stock, "dst", "inner").selectExpr(
        "src AS node", "dst AS offer_sku", "price_cents"
    )
    in_stock_edges = materialize(in_stock_edges, "stocked-substitutes")
    targets = in_stock_edges.select("node").distinct()
    paths = shortest_paths(
        edges.withColumn("weight", F.lit(0)),
        sources,
        targets,
        max_hops - 1,
        nearest_only=True,
    )
    priced_paths = lookup_join(
        paths, products.selectExpr("sku AS start", "price_cents"), "start"
    )
    price_neighbours = neighbours_by_value(
        priced_paths, in_stock_edges, ["node"], "price_cents", "offer_sku"
    )
    candidates = lookup_join(
        priced_paths, price_neighbours, ["node", "price_cents"], "inner"
    ).select(
        F.col("start").alias("sku"),
        "neighbour.offer_sku",
        (F.col("hops") + 1).alias("hops"),
        F.abs(as_long("price_cents") - F.col("neighbour.price_cents")).alias(
            "price_gap_cents"
        ),
    )
    offers = top_k_per_group(
        candidates, ["sku"], ["price_gap_cents", "offer_sku"], 1, "_best"
    ).drop("_best")
    return sources.toDF("sku").join(offers, "sku", "left")
