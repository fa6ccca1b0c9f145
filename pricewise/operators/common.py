"""Building blocks shared by the report operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import band_id, claim_tags, mean_of, orders_count, ratio_pct, units_sum

SPLIT_ROWS = 1_000_000  # lines of one key that a task joins


def with_band(master: DataFrame, edges: Sequence | None = None) -> DataFrame:
    """Master rows with their price band number as ``band_id``."""
    return master.withColumn("band_id", band_id("price") if edges is None else band_id("price", edges))


def by_order(lines: DataFrame) -> DataFrame:
    """``lines`` dealt to tasks by order, so that reports can count the distinct orders of their groups in place.

    Such a count holds all orders of a task in memory. The lines therefore go to as many tasks
    as the session has shuffle partitions, which adaptive execution doesn't merge again.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")


def counts_for_order(keys: Sequence[str]) -> Column:
    """Whether a row is the one that stands for its order in its group of ``keys``; rows without an order never are."""
    same_order = Window.partitionBy(*keys, "order_id").orderBy("order_id")
    return F.col("order_id").isNotNull() & (F.row_number().over(same_order) == 1)


def join_per_key(lines: DataFrame, per_key: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``per_key``, which has one row per ``key``, to ``lines``.

    A key with more than ``SPLIT_ROWS`` lines gets a task for each so many of them: its
    lines are dealt by a hash of ``spread_by`` and its row of ``per_key`` is repeated. The
    table of such keys has at most one row per ``SPLIT_ROWS`` lines and is broadcast.
    """
    parts = F.ceil(F.count("*") / SPLIT_ROWS).cast("int").alias("_parts")
    large = lines.groupBy(key).agg(parts).where("_parts > 1")
    return dealt(lines, large, key, spread_by).join(repeated(per_key, large, key), [key, "_salt"], how).drop("_salt")


def dealt(lines: DataFrame, large: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """``lines`` with the part of their key they belong to as ``_salt``; ``large`` has the ``_parts`` of keys with several."""
    salt = F.pmod(F.xxhash64(*spread_by), F.coalesce("_parts", F.lit(1))).cast("int")
    return lines.join(F.broadcast(large), key, "left").withColumn("_salt", salt).drop("_parts")


def repeated(lookup: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """``lookup`` with each row once for every part of its key, numbered as ``_salt``."""
    salts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return lookup.join(F.broadcast(large), key, "left").withColumn("_salt", F.explode(salts)).drop("_parts")


def claim_totals(master: DataFrame, keys: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """Totals of the lines per ``keys`` and claim tag; lines without tags have a NULL tag.

    One line of each order is marked per tag, so orders are counted by adding up marks, and
    only sums per product are shuffled if the lines come from ``by_order``.
    ``base_sum`` and ``base_lines`` count each line under its first tag only; over
    all tags they add up to the lines themselves.
    """
    group = [*keys, "claim_tag"]
    tags = master.select(*keys, "product_id", "order_id", "quantity", "price", F.posexplode_outer(claim_tags("claims", sep)).alias("_pos", "claim_tag"))
    marked = tags.withColumn("_new_order", counts_for_order(group))
    first = F.coalesce("_pos", F.lit(0)) == 0
    per_product = marked.groupBy(*group, "product_id").agg(
        F.count_if("_new_order").alias("_orders"),
        F.sum("quantity").alias("_units"),
        F.sum("price").alias("_sum"),
        F.count("price").alias("_lines"),
        F.max("price").alias("_max"),
        F.sum(F.when(first, F.col("price"))).alias("_base_sum"),
        F.count(F.when(first, F.col("price"))).alias("_base_lines"),
    )
    return per_product.groupBy(*group).agg(
        F.count("product_id").alias("product_count"),
        F.sum("_orders").alias("order_count"),
        F.sum("_units").cast("bigint").alias("total_units"),
        F.try_divide(F.sum("_sum").cast("decimal(20,2)"), F.sum("_lines")).alias("mean_price"),
        F.max("_max").alias("max_price"),
        F.sum("_base_sum").cast("decimal(20,2)").alias("base_sum"),
        F.sum("_base_lines").alias("base_lines"),
    )


def quantity_mean() -> Column:
    """Exact mean quantity per row, 2 decimals."""
    return mean_of(F.col("quantity").cast("decimal(10,0)"))


def totals(
    orders: str | None = "orders",
    units: str | None = "units",
    revenue: str | None = "revenue",
    avg_price: str | None = "avg_price",
) -> list[Column]:
    """The usual report measures; pass None to leave one out."""
    out = []
    if orders:
        out.append(orders_count().alias(orders))
    if units:
        out.append(units_sum().alias(units))
    if revenue:
        out.append(F.sum("revenue").alias(revenue))
    if avg_price:
        out.append(mean_of("price").alias(avg_price))
    return out


def share_within(units: str, keys: Sequence[str]) -> Column:
    """100 x units / the units of the row's group over ``keys`` (all rows if empty), 1 decimal.

    Applied to aggregated rows only, so the window holds one row per group.
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return ratio_pct(F.col(units), F.sum(units).over(w))


def dense_rank_desc(value: Column | str, keys: Sequence[str] = ()) -> Column:
    """Dense rank, 1 for the largest value, within ``keys`` (all rows if empty)."""
    value = F.col(value) if isinstance(value, str) else value
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(value.desc())
    return F.dense_rank().over(w).cast("int")


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)
