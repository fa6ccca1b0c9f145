"""Products that resemble each other, and labels that are spellings of one another.

Both find candidates through keys that similar items are sure to share, so items are
never compared all with all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import claim_tags, rounded
from ..session import cut_lineage
from .common import dealt, repeated
from .staging import clean_geography, clean_products

COMMON_TAGS = 63  # tags kept as bits of a bigint
TAG_PRODUCTS = 2_000  # products of one tag that a task compares with all others of the tag


def product_tags(products: DataFrame) -> DataFrame:
    """``product_id``, ``tag`` for every claim and ingredient of a product, over all its listings; case doesn't matter."""

    def marked(column: str, mark: str) -> Column:
        return F.coalesce(F.transform(claim_tags(F.lower(column)), lambda tag: F.concat(F.lit(mark), tag)), F.array())

    tags = F.explode(F.concat(marked("claims", "claim:"), marked("ingredient_tags", "ingredient:")))
    return products.where("product_id is not null").select("product_id", tags.alias("tag")).distinct()


def packed_tags(products: DataFrame) -> DataFrame:
    """A row per product and ``tag``, with all tags of the product in a form that is quick to compare.

    The commonest tags are ``bits`` of a number and the ``others`` stay texts; ``size`` is
    how many the product has. ``place`` counts them from the rarest, and ``bits_before``
    and ``others_before`` are those rarer than ``tag``.
    """
    tags = product_tags(products)
    uses = cut_lineage(tags.groupBy("tag").agg(F.count("*").alias("uses")))
    commonest = uses.orderBy(F.desc("uses"), F.desc("tag")).limit(COMMON_TAGS)
    bit = commonest.agg(F.reverse(F.sort_array(F.collect_list(F.struct("uses", "tag")))).alias("tags")).select(F.posexplode("tags.tag").alias("bit", "tag"))
    ranked = tags.join(uses.join(bit, "tag", "left"), "tag")
    sets = ranked.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("uses", "tag", "bit"))).alias("tags"))

    def bits(tags: Column) -> Column:
        return F.aggregate(tags, F.lit(0).cast("bigint"), lambda found, t: found.bitwiseOR(F.coalesce(F.call_function("shiftleft", F.lit(1).cast("bigint"), t["bit"]), F.lit(0))))

    def others(tags: Column) -> Column:
        return F.transform(F.filter(tags, lambda t: t["bit"].isNull()), lambda t: t["tag"])

    packed = sets.select("product_id", F.size("tags").alias("size"), bits(F.col("tags")).alias("bits"), others(F.col("tags")).alias("others"), "tags")
    each = packed.select("product_id", "size", "bits", "others", "tags", F.posexplode("tags.tag").alias("place", "tag"))
    before = F.slice("tags", F.lit(1), F.col("place"))
    return each.select("product_id", "size", "bits", "others", "place", "tag", bits(before).alias("bits_before"), others(before).alias("others_before"))


def comparable_products(lines: DataFrame, products: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of products that share at least ``min_similarity`` of their claims and ingredients, and the gap between their prices.

    Two sets that similar share one of their rarest tags: if each leaves out as many of
    its commonest ones as it must share, less one, they still meet. So only rare tags are
    joined on, and a pair is taken at the rarest tag that it shares. The products of a tag
    are dealt to several tasks, as all products may share few tags.
    """
    prices = lines.groupBy("product_id").agg(F.sum("price").cast("decimal(20,2)").alias("price"), F.count("*").cast("decimal(12,0)").alias("lines"))
    needed = F.ceil(F.col("size") * F.lit(min_similarity) - 1e-9)
    met = cut_lineage(packed_tags(products).where(F.col("place") <= F.col("size") - needed).join(prices, "product_id", "left"))
    large = met.groupBy("tag").agg(F.ceil(F.count("*") / TAG_PRODUCTS).cast("int").alias("_parts")).where("_parts > 1")
    tasks = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = dealt(met, large, "tag", ["product_id"]).repartition(tasks, "tag", "_salt").alias("a")
    b = repeated(met, large, "tag").repartition(tasks, "tag", "_salt").alias("b")

    both = F.bit_count(F.col("a.bits").bitwiseAND(F.col("b.bits")))
    some = (F.size("a.others") > 0) & (F.size("b.others") > 0)
    shared = both + F.when(some, F.size(F.array_intersect("a.others", "b.others"))).otherwise(0)
    similarity = shared / (F.col("a.size") + F.col("b.size") - shared)
    met_before = (F.col("a.bits_before").bitwiseAND(F.col("b.bits_before")) != 0) | F.arrays_overlap("a.others_before", "b.others_before")
    same_tag = (F.col("a.tag") == F.col("b.tag")) & (F.col("a._salt") == F.col("b._salt"))
    pairs = a.join(b.hint("shuffle_hash"), same_tag & (F.col("a.product_id") < F.col("b.product_id")) & ~met_before & (similarity >= min_similarity))
    ratio = F.try_divide((100 * F.col("b.price") * F.col("a.lines")).cast("decimal(28,2)"), (F.col("a.price") * F.col("b.lines")).cast("decimal(26,2)"))
    return pairs.select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        shared.cast("bigint").alias("shared_tags"),
        similarity.alias("similarity"),
        *[rounded(F.try_divide(F.col(f"{x}.price"), F.col(f"{x}.lines")), 2).alias(f"avg_price_{x}") for x in "ab"],
        rounded(ratio - 100, 1, 22).alias("price_gap_pct"),
    )


def label_counts(purchases: DataFrame, consumers: DataFrame, geography: DataFrame, products: DataFrame) -> DataFrame:
    """``field``, ``label``, ``label_rows`` of every label that reports group by."""
    geography = clean_geography(geography)
    fields = {
        "state": geography, "category": clean_products(products), "city_tier": geography, "occasion": geography, "persona": consumers, "channel": purchases,
    }
    counts = [
        table.where(F.col(name).isNotNull()).groupBy(F.lit(name).alias("field"), F.col(name).alias("label")).agg(F.count("*").alias("label_rows"))
        for name, table in fields.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def label_alias_suggestions(labels: DataFrame) -> DataFrame:
    """Labels that are probably another spelling of a commoner one of their field.

    Two labels are alike if they differ only in case and in characters other than letters
    and digits, or by a single letter in texts of four or more. ``labels`` is ``label_counts``.
    Labels that differ by a replaced letter are equal without it, and one with a letter
    more equals the other without it. So every label looks up its own text and its texts
    with one letter left out, and takes the commonest label found under any of them.

    A long label has hundreds of such texts. So each is only a hash with the label's number,
    in order of rank, and the labels are dealt evenly to tasks before they are written out.
    """
    core = F.regexp_replace(F.lower("label"), r"[^\p{L}\p{M}\p{N}]", "")
    ordered = labels.withColumn("core", core).where("core <> ''").orderBy(F.desc("label_rows"), "label")
    labels = cut_lineage(ordered.withColumn("rank", F.monotonically_increasing_id()))
    size = F.char_length("core")

    def key(kind: str, at: Column | None = None) -> Column:
        """The text, or the text without letter ``at``; a replaced letter must stand at the same place."""
        if at is None:
            return F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("at"), F.col("core").alias("text"))
        left = F.concat(F.substring("core", F.lit(1), at - 1), F.substring("core", at + 1, size))
        return F.struct(F.lit(kind).alias("kind"), (at if kind == "replaced" else F.lit(0)).alias("at"), left.alias("text"))

    letters = F.filter(F.sequence(F.lit(1), size), lambda at: F.substring("core", at, F.lit(1)).rlike(r"\p{L}"))
    letters = F.when(size >= 4, letters).otherwise(F.array().cast("array<int>"))
    whole = F.when(size >= 4, F.array(key("longer"), key("shorter"))).otherwise(F.array())

    def keys(without: str, itself: str) -> Column:
        """All keys, each as a hash: texts of one letter less under ``without``, the whole text under ``itself``."""
        found = F.concat(
            F.array(key("equal")),
            F.transform(letters, lambda at: key("replaced", at)),
            F.transform(letters, lambda at: key(without, at)),
            F.filter(whole, lambda k: k["kind"] == itself),
        )
        return F.explode(F.transform(found, lambda k: F.xxhash64("field", k["kind"], k["at"], k["text"])))

    tasks = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt_labels = labels.select("field", "core", "rank").repartition(tasks, "rank")
    first = dealt_labels.select("rank", keys("longer", "shorter").alias("key")).groupBy("key").agg(F.min("rank").alias("best"))
    found = dealt_labels.select("rank", keys("shorter", "longer").alias("key")).join(first.hint("merge"), "key").where("best < rank")
    best = found.groupBy("rank").agg(F.min("best").alias("best"))
    suggested = labels.select(F.col("rank").alias("best"), F.col("label").alias("suggested_label"), F.col("label_rows").alias("suggested_rows"))
    return labels.join(best, "rank").join(suggested, "best").select("field", "label", "label_rows", "suggested_label", "suggested_rows")
