"""Data-quality audits run before or beside a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import ratio_pct, units_sum
from ..sources import SCHEMAS
from .staging import (
    CLEAN_GEOGRAPHY_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    GEOGRAPHY_COLUMNS,
    MASTER_COLUMNS,
    PRODUCT_COLUMNS,
    clean_transactions,
    usable_consumers,
)

# Lookup tables whose repeated keys multiply master lines, with their key column.
LOOKUP_KEYS: dict[str, str] = {
    "consumer_insights": "user_id",
    "geography_occasion": "order_id",
    "product_metadata": "product_id",
}


def lookup_key_duplicates(
    purchases: DataFrame, consumers: DataFrame, geography: DataFrame, products: DataFrame
) -> DataFrame:
    """Lookup keys present in two or more rows, with exact-repeat and referencing counts.

    Purchases are scanned once: each line is unpivoted to its three
    (lookup, key) pairs and counted in one aggregation, then joined to the
    repeated keys of all three lookups.
    """
    tables = {"consumer_insights": consumers, "geography_occasion": geography, "product_metadata": products}
    dups = None
    for lookup, key in LOOKUP_KEYS.items():
        df = tables[lookup]
        part = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("row_count"), F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(lookup).alias("lookup"), F.col(key).alias("key_value"), "row_count", "distinct_rows")
        )
        dups = part if dups is None else dups.unionByName(part)
    pairs = F.array(
        *[F.struct(F.lit(lookup).alias("lookup"), F.col(key).alias("key_value")) for lookup, key in LOOKUP_KEYS.items()]
    )
    refs = (
        purchases.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("key_value").isNotNull())
        .groupBy("lookup", "key_value")
        .agg(F.count("*").alias("referencing_lines"))
    )
    return dups.join(refs, ["lookup", "key_value"], "left").select(
        "lookup",
        "key_value",
        "row_count",
        "distinct_rows",
        F.coalesce(F.col("referencing_lines"), F.lit(0)).cast("bigint").alias("referencing_lines"),
    )


def master_with_match_flags(
    clean_tx: DataFrame, consumers: DataFrame, clean_geo: DataFrame, clean_prod: DataFrame
) -> DataFrame:
    """Master rows plus flags saying whether the line matched geography and product rows."""
    geo = clean_geo.where(F.col("order_id").isNotNull()).select(
        "order_id", *GEOGRAPHY_COLUMNS, F.lit(True).alias("_geo_match")
    )
    prod = clean_prod.where(F.col("product_id").isNotNull()).select(
        "product_id", *PRODUCT_COLUMNS, F.lit(True).alias("_product_match")
    )
    enriched = (
        clean_tx.join(usable_consumers(consumers), "user_id", "inner")
        .join(geo, "order_id", "left")
        .join(prod, "product_id", "left")
    )
    return enriched.select(*MASTER_COLUMNS, "_geo_match", "_product_match")


def orphan_line_audit(flagged_master: DataFrame) -> DataFrame:
    """Per channel: master rows lacking geography or product attributes, and their units."""
    no_geo = F.col("_geo_match").isNull()
    no_prod = F.col("_product_match").isNull()
    q = F.col("quantity")
    return flagged_master.groupBy("channel").agg(
        F.count("*").alias("lines"),
        F.count(F.when(no_geo, 1)).alias("no_geography"),
        F.count(F.when(no_prod, 1)).alias("no_product"),
        F.coalesce(F.sum(F.when(no_geo, q)), F.lit(0)).cast("bigint").alias("units_without_geography"),
        F.coalesce(F.sum(F.when(no_prod, q)), F.lit(0)).cast("bigint").alias("units_without_product"),
    )


RECONCILIATION_STEPS = ("received", "clean", "with_persona", "profiles", "geography", "master")


def master_reconciliation(
    purchases: DataFrame, consumers: DataFrame, geography: DataFrame, products: DataFrame
) -> DataFrame:
    """Lines, units and revenue after each step from the raw order lines to master.

    Cleaning and the lack of a usable persona lose lines; repeated lookup keys multiply
    them. How often a line is in master follows from the number of lookup rows of its
    buyer, order and product, so master itself is never built: each clean line is
    joined to three counts, of which those of orders and products hold repeated keys only.
    """

    def rows_per(lookup: DataFrame, key: str, least: int) -> DataFrame:
        counts = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(f"_{key}_rows"))
        return counts.where(F.col(f"_{key}_rows") >= least)

    lines = (
        clean_transactions(purchases)
        .join(rows_per(usable_consumers(consumers), "user_id", 1), "user_id", "left")
        .join(rows_per(geography, "order_id", 2), "order_id", "left")
        .join(rows_per(products, "product_id", 2), "product_id", "left")
    )
    profiles = F.coalesce("_user_id_rows", F.lit(0))
    with_geography = profiles * F.coalesce("_order_id_rows", F.lit(1))
    times = [F.lit(1), F.least(profiles, F.lit(1)), profiles, with_geography, with_geography * F.coalesce("_product_id_rows", F.lit(1))]

    def total(amount, kind: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)

    def step(number: int, lines, units, revenue):
        name = F.lit(RECONCILIATION_STEPS[number - 1])
        return F.struct(F.lit(number).alias("step"), name.alias("name"), lines.alias("lines"), units.alias("units"), revenue.alias("revenue"))

    received = purchases.agg(
        step(1, F.count("*"), total("quantity", "decimal(38,6)"), total(F.round(F.col("price") * F.col("quantity"), 2), "decimal(38,2)")).alias("s")
    )
    later = lines.agg(
        F.array(
            *[
                step(number, total(n, "bigint"), total(n * F.col("quantity"), "decimal(38,6)"), total(n * F.col("revenue"), "decimal(38,2)"))
                for number, n in enumerate(times, start=2)
            ]
        ).alias("s")
    )
    before = Window.orderBy("step")
    return received.unionByName(later.select(F.explode("s").alias("s"))).select("s.*").select(
        "*",
        (F.col("lines") - F.lag("lines").over(before)).alias("lines_change"),
        (F.col("revenue") - F.lag("revenue").over(before)).cast("decimal(38,2)").alias("revenue_change"),
    )


def persona_double_counting(purchases: DataFrame, consumers: DataFrame, master: DataFrame) -> DataFrame:
    """How far repeated lines and lookup rows overstate each persona's units and revenue in ``master``.

    Against it stand the same lines counted once: equal order lines are one, whatever the
    number of the buyer's profiles and of rows for the order and product. A buyer with
    several personas counts under each. The row without a persona covers everything.
    """
    profiles = usable_consumers(consumers).select("user_id", "persona").distinct()
    single = clean_transactions(purchases.distinct())
    everyone = profiles.select("user_id").distinct().withColumn("persona", F.lit(None).cast("string"))

    def totals(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("persona").agg(units_sum().alias(f"{name}_units"), F.sum("revenue").cast("decimal(22,2)").alias(f"{name}_revenue"))

    counted = totals(single.join(profiles.unionByName(everyone), "user_id"), "single")
    in_master = totals(master, "master")
    all_rows = in_master.agg(*[F.sum(name).cast(kind).alias(name) for name, kind in in_master.dtypes[1:]]).where("master_units is not null")
    in_master = in_master.unionByName(all_rows.withColumn("persona", F.lit(None).cast("string")))
    both = in_master.join(counted.withColumnRenamed("persona", "_persona"), F.col("persona").eqNullSafe(F.col("_persona")))
    overstated = ratio_pct(F.col("master_revenue") - F.col("single_revenue"), "single_revenue", 2, 22)
    return both.select("persona", "master_units", "single_units", "master_revenue", "single_revenue", overstated.alias("overstated_pct"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values for every column of one input.

    The table is unpivoted to (column, value as text) so that one partially
    aggregated pass covers all columns.
    """
    cells = []
    for field in df.schema.fields:
        is_text = isinstance(field.dataType, StringType)
        value = F.col(field.name).cast("string")
        blank = (F.trim(F.col(field.name)) == F.lit("")) if is_text else F.lit(False)
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                value.alias("value"),
                F.coalesce(blank, F.lit(False)).alias("blank"),
            )
        )
    cell = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    return cell.groupBy("column_name").agg(
        F.count("*").alias("total_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.count(F.when(F.col("blank"), 1)).alias("empty_count"),
        F.count_distinct("value").alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def raw_input_profile(inputs: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of every input, by the inputs' declared names."""
    parts = [column_profile(df, name) for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating what each audit returns, over the raw inputs registered as views.


def _dup_sql(lookup: str, key: str) -> str:
    cols = ", ".join(SCHEMAS[lookup].fieldNames())
    return f"""
SELECT '{lookup}' AS lookup, d.{key} AS key_value, d.row_count, d.distinct_rows,
       COALESCE(r.n, 0) AS referencing_lines
FROM (SELECT {key}, COUNT(*) AS row_count, COUNT(DISTINCT ({cols})) AS distinct_rows
      FROM {lookup} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2) d
LEFT JOIN (SELECT {key}, COUNT(*) AS n FROM purchases GROUP BY {key}) r ON d.{key} = r.{key}
"""


LOOKUP_KEY_DUPLICATES_SQL = " UNION ALL ".join(_dup_sql(t, k) for t, k in LOOKUP_KEYS.items())

ORPHAN_LINE_AUDIT_SQL = f"""
WITH m AS (
  SELECT t.channel, t.quantity, g.order_id IS NULL AS no_geo, p.product_id IS NULL AS no_prod
  FROM ({CLEAN_TRANSACTIONS_SQL}) t
  JOIN consumer_insights c ON t.user_id = c.user_id AND c.persona IS NOT NULL AND c.persona <> ''
  LEFT JOIN ({CLEAN_GEOGRAPHY_SQL}) g ON t.order_id = g.order_id
  LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON t.product_id = p.product_id)
SELECT channel, COUNT(*) AS lines, COUNT(*) FILTER (WHERE no_geo) AS no_geography,
       COUNT(*) FILTER (WHERE no_prod) AS no_product,
       COALESCE(SUM(quantity) FILTER (WHERE no_geo), 0) AS units_without_geography,
       COALESCE(SUM(quantity) FILTER (WHERE no_prod), 0) AS units_without_product
FROM m GROUP BY channel
"""


def _profile_sql(table: str, field) -> str:
    name = field.name
    is_text = isinstance(field.dataType, StringType)
    blank = f"COUNT(*) FILTER (WHERE trim(\"{name}\", ' ') = '')" if is_text else "0"
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*) AS total_rows, "
        f"COUNT(*) - COUNT(\"{name}\") AS null_count, {blank} AS empty_count, "
        f"COUNT(DISTINCT \"{name}\") AS distinct_count FROM {table}"
    )


RAW_INPUT_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, field) for table, schema in SCHEMAS.items() for field in schema.fields
)
