"""Basket mining and store linkage.

Baskets are the distinct products a customer bought at one store on one
day. Frequent itemsets come from Spark's distributed FP-Growth, which
grows conditional trees partitioned by item instead of enumerating the
subsets of every basket. Store groups are connected components of the
"shares enough customers" graph, found by iterative min-label propagation
over the (small) edge list with the lineage cut at every round.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.sources.writers import ensure_checkpoint_dir


def baskets(sales: DataFrame) -> DataFrame:
    """One row per basket (customer, store, day) with its distinct products."""
    return (
        sales.filter((F.col("units_sold") >= 1) & F.col("customer_id").isNotNull())
        .select("customer_id", "store_id", "sale_date", "product_id")
        .distinct()
        .groupBy("customer_id", "store_id", "sale_date")
        .agg(F.collect_list("product_id").alias("items"))
    )


def frequent_itemsets(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """All product sets contained in at least ``min_baskets`` baskets."""
    return _itemsets(_stored_baskets(sales), min_baskets)


def _stored_baskets(sales: DataFrame) -> DataFrame:
    """The items of every basket, stored once, as they are counted and mined."""
    ensure_checkpoint_dir(sales.sparkSession)
    return baskets(sales).select("items").checkpoint(eager=True)


def _itemsets(b: DataFrame, min_baskets: int) -> DataFrame:
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, size int, baskets bigint")
    # FP-Growth keeps sets with count >= ceil(minSupport * n); half a basket
    # below the bound makes that exactly min_baskets despite rounding.
    model = FPGrowth(itemsCol="items", minSupport=(min_baskets - 0.5) / n, minConfidence=1.0).fit(b)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    ).filter(F.col("baskets") >= min_baskets)


def frequent_product_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` baskets, with
    support and both confidences."""
    stored = _stored_baskets(sales)
    sets = _itemsets(stored, min_baskets)
    n = stored.agg(F.count(F.lit(1))).scalar()
    singles = sets.filter(F.col("size") == 1).select(
        F.col("items")[0].alias("_item"), F.col("baskets").alias("_item_baskets")
    )
    pairs = sets.filter(F.col("size") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), "baskets"
    )
    a = singles.withColumnsRenamed({"_item": "_a", "_item_baskets": "_a_baskets"})
    b = singles.withColumnsRenamed({"_item": "_b_item", "_item_baskets": "_b_baskets"})
    return (
        pairs.join(a, F.col("product_a") == F.col("_a"))
        .join(b, F.col("product_b") == F.col("_b_item"))
        .select(
            "product_a",
            "product_b",
            "baskets",
            ratio(F.col("baskets"), n).alias("support"),
            ratio(F.col("baskets"), F.col("_a_baskets")).alias("confidence_ab"),
            ratio(F.col("baskets"), F.col("_b_baskets")).alias("confidence_ba"),
        )
    )


def store_links(sales: DataFrame, stores: DataFrame, min_shared: int = 3) -> DataFrame:
    """Store pairs (a < b) with at least ``min_shared`` distinct shared customers.

    Customer-store incidences are made distinct first, so a customer yields
    one pair per two stores visited, however many receipts it has.
    """
    visits = (
        sales.filter(F.col("customer_id").isNotNull())
        .join(stores.select("store_id"), "store_id", "left_semi")
        .select("customer_id", "store_id")
        .distinct()
    )
    a = visits.withColumnRenamed("store_id", "store_a")
    b = visits.withColumnRenamed("store_id", "store_b")
    return (
        a.join(b, "customer_id")
        .filter(F.col("store_a") < F.col("store_b"))
        .groupBy("store_a", "store_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``component`` = least node id reachable from each node.

    ``nodes`` has column ``id``; ``edges`` columns ``src``, ``dst``. Each round
    moves every node to the least label among itself and its neighbours, and
    on to the label of that node, so long chains shorten by half each time.
    The lineage is cut with a checkpoint after every round, and the loop ends
    when no label changes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("component")).checkpoint(eager=True)
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("component").alias("offer")
        )
        updated = (
            labels.join(offered.groupBy("id").agg(F.min("offer").alias("offer")), "id", "left")
            .select("id", F.least("component", F.coalesce("offer", "component")).alias("component"))
            .checkpoint(eager=True)
        )
        onward = updated.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        updated = updated.join(onward, "component").select("id", F.col("_next").alias("component")).checkpoint(eager=True)
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "id").filter(
            F.col("component") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def store_customer_groups(sales: DataFrame, stores: DataFrame, min_shared: int = 3) -> DataFrame:
    """Groups of stores linked through shared customers, one row per store."""
    links = store_links(sales, stores, min_shared).select(
        F.col("store_a").alias("src"), F.col("store_b").alias("dst")
    )
    nodes = stores.select(F.col("store_id").alias("id")).distinct()
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("store_id"), F.col("component").alias("group_id"), "group_size"
    )
