"""Market basket analysis of frequently co-purchased products, with no limit on basket size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.components import connected_components
from ordermart.operators.cooccurrence import find_cooccurring_pairs
from ordermart.operators.joins import lookup_join
from ordermart.operators.ranking import scalar_aggregate
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize


def build_baskets(mart: Mart) -> DataFrame:
    """Materialize the distinct products per order, since both analyses read them several times."""
    return materialize(mart.items("order_id", "product_id").distinct(), "baskets")


def find_copurchase_pairs(baskets: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    pairs = find_cooccurring_pairs(baskets, "order_id", "product_id")
    pairs = pairs.toDF("product_a", "product_b", "pair_orders")
    order_counts = baskets.groupBy("product_id").count()
    for side in "ab":
        product_col = f"product_{side}"
        pairs = lookup_join(
            pairs, order_counts.toDF(product_col, f"orders_{side}"), product_col
        )
    return pairs.withColumn(
        "baskets", scalar_aggregate(baskets, F.count_distinct("order_id"))
    ).selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "double(pair_orders) * baskets / (double(orders_a) * orders_b) AS lift",
    )


def find_copurchase_groups(baskets: DataFrame) -> DataFrame:
    """Assign each sold product to its connected component in the graph of repeat co-purchases."""
    edges = find_cooccurring_pairs(baskets, "order_id", "product_id").select("a", "b")
    components = connected_components(edges).toDF("product_id", "group_id")
    with_sizes = lookup_join(
        components,
        components.groupBy("group_id").agg(F.count("*").alias("size")),
        "group_id",
    )
    return (
        baskets.select("product_id")
        .distinct()
        .join(with_sizes, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
