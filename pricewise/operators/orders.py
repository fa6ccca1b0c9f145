"""Reports on orders as a whole: products bought together and price bands from one order to the next.

Both split what may be too much for one task: a very large order into blocks of
products, a bulk buyer's history into days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import BAND_EDGES, dec, ratio_pct, rounded
from ..session import cut_lineage


def product_bundle_pairs(lines: DataFrame, block: int = 256) -> DataFrame:
    """Pairs of products that share orders: how often, how much more than by chance, and at which prices.

    ``lines`` are cleaned order lines; those without an order or product are left out.
    ``lift`` is the number of shared orders over the number expected if the two
    products were bought independently. Lines are first summed per order and product.
    An order of many products is dealt to blocks of about ``block`` products, and each
    pair of blocks is a join key of its own.
    """
    same_order = Window.partitionBy("order_id")
    items = lines.where("order_id is not null and product_id is not null").groupBy("order_id", "product_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("revenue").alias("revenue")
    )
    items = cut_lineage(
        items.select(
            "*",
            F.count("*").over(same_order).alias("_size"),
            (F.col("product_id") == F.min("product_id").over(same_order)).cast("int").alias("_counts_order"),
        )
    )
    products = items.groupBy("product_id").agg(F.count("*").alias("orders"), F.sum("_counts_order").alias("_first"))
    all_orders = products.select(F.sum("_first")).scalar()

    blocks = F.ceil(F.col("_size") / block).cast("int")
    shared = items.where("_size > 1").withColumn("_own", F.pmod(F.xxhash64("product_id"), blocks).cast("int"))
    each = F.explode(F.sequence(F.lit(0), blocks - 1))

    def side(name: str, own: str, other: str) -> DataFrame:
        measures = [F.col(c).alias(f"{c}_{name}") for c in ("lines", "price", "revenue")]
        return shared.select("order_id", F.col("_own").alias(own), each.alias(other), F.col("product_id").alias(f"product_{name}"), *measures)

    pairs = side("a", "_block_a", "_block_b").join(side("b", "_block_b", "_block_a"), ["order_id", "_block_a", "_block_b"])
    sums = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"),
        *[F.try_divide(F.sum(f"price_{x}").cast("decimal(20,2)"), F.sum(f"lines_{x}")).alias(f"mean_{x}") for x in "ab"],
        F.sum(F.col("revenue_a") + F.col("revenue_b")).cast("decimal(22,2)").alias("revenue_together"),
    )
    for x in "ab":
        sums = sums.join(products.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    together, by_chance = F.col("orders_together").cast("double") * all_orders, F.col("orders_a").cast("double") * F.col("orders_b")
    return sums.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (together / by_chance).alias("lift"),
        rounded("mean_a", 2).alias("avg_price_a"),
        rounded("mean_b", 2).alias("avg_price_b"),
        "revenue_together",
    )


def price_band_switching(master: DataFrame, bands: Sequence = BAND_EDGES) -> DataFrame:
    """How often each persona's buyers go from one price band to another between consecutive orders.

    An order's price is its revenue per unit and its time that of its first line;
    orders without a time are left out. Orders are compared within each buyer's days
    first, then the last order of a day with the first of the buyer's next one, so
    no task needs the whole history of a bulk buyer.
    """
    buyer = ["persona", "user_id"]
    orders = master.where("order_id is not null").groupBy(*buyer, "order_id").agg(
        F.min("timestamp").alias("_time"), F.sum("revenue").alias("_revenue"), F.sum("quantity").alias("_units")
    )
    # Compared with whole multiples of the edges, as a quotient might be rounded up to one.
    passed = [F.when(F.col("_revenue") >= dec(edge) * F.col("_units"), 1).otherwise(0) for edge in bands]
    orders = orders.where("_time is not null").select(
        *buyer, F.to_date("_time").alias("_day"), F.struct("_time", "order_id").alias("_at"), sum(passed, F.lit(1)).alias("to_band")
    )
    orders = cut_lineage(orders)  # read for each day's orders and again for its first and last ones
    in_day = Window.partitionBy(*buyer, "_day").orderBy("_at")
    followed = orders.withColumn("from_band", F.lag("to_band").over(in_day))
    days = followed.groupBy(*buyer, "_day").agg(F.min_by("to_band", "_at").alias("to_band"), F.max_by("to_band", "_at").alias("_last"))
    between_days = days.withColumn("from_band", F.lag("_last").over(Window.partitionBy(*buyer).orderBy("_day")))

    switch = ["persona", "from_band", "to_band"]
    switches = followed.select(*switch, "user_id").unionByName(between_days.select(*switch, "user_id")).where("from_band is not null")
    per_buyer = switches.groupBy(*switch, "user_id").agg(F.count("*").alias("switches"))
    counts = per_buyer.groupBy(*switch).agg(F.sum("switches").alias("switches"), F.count("*").alias("buyers"))
    whole = F.sum("switches").over(Window.partitionBy("persona", "from_band"))
    return counts.withColumn("share_pct", ratio_pct("switches", whole))
