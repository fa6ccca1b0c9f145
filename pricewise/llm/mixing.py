"""Interleaves sources so that every prefix of the result holds them in their target weights.

As in proportionate-fair scheduling, the rows of each source are cut into parts, and
part i of a source of weight w is released at time i / w and due at (i + 1) / w. The
earliest deadline goes first. With very many sources their deadlines may pile up, so
sources are put into classes whose weights are within a factor of two. Parts are
ranked by deadline within their class, and then classes are interleaved by the
deadlines of their own parts, which have a closed form. All deadlines come from exact
weights and running numbers, so no error adds up, and no step sees all parts at once.

A source is never a block away from its share of a prefix while no source has run
out: it is less than 3 parts off within its class and less than one part per class
off between classes, and a block is that many parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .store import stored
from .words import unused_name

BLOCK_ROWS = 256
CLASSES = 28  # sources with less than 2**-27 of the largest weight share the last one
ROWS_PER_BUCKET = 10_000


def _named(source: Column) -> Column:
    """The source as a text that tells null from every other text."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def tempered_weights(docs: DataFrame, power: float = 0.5, source: str = "source") -> DataFrame:
    """``source``, ``weight`` for every source: its number of rows to the ``power``, which lifts small sources."""
    return docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def _parts_before(deadline: Column, own: Column, classes: list) -> Column:
    """How many parts of other classes come before a part with this deadline in class ``own``."""
    total = F.lit(0).cast("bigint")
    for other in classes:

        def is_before(number: Column, other=other) -> Column:
            due = number / F.lit(other.weight)
            return (due < deadline) | ((due == deadline) & (F.lit(other.mix_class) < own))

        near = F.floor(deadline * other.weight)  # may be one off by rounding
        number = F.when(is_before(near + 1), near + 1).when(is_before(near), near).otherwise(near - 1)
        total += F.when(own == other.mix_class, 0).otherwise(F.least(number, F.lit(other.parts)))
    return total


def mix(docs: DataFrame, weights: DataFrame, rest: float | None = None, source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` in mixed order, with a ``position`` that sorts it; every row is kept.

    ``weights`` has the target weight (``weight``) of each ``source``; a null source
    stands for rows without one. Sources missing there get the weight ``rest``, by
    default the smallest one. Rows of one source are in an order drawn from a hash of
    the row. Once a source has run out, its share goes to sources of like weight first.
    Positions may have gaps. If ``docs`` has a ``position``, the new column is
    ``position_``. ``block_rows`` below ``CLASSES`` + 4 count as that many.
    """
    part_rows = max(1, block_rows // (CLASSES + 4))
    output = unused_name(docs, "position")
    hashed = [f.name for f in docs.schema.fields if "map" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), _named(F.col(source)).alias("mix_source"), F.xxhash64(*hashed).alias("mix_hash"))
    buckets = max(1, docs.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("mix_bucket", F.pmod("mix_hash", F.lit(buckets)))

    by_bucket = Window.partitionBy("mix_source").orderBy("mix_bucket")
    sizes = stored(rows.groupBy("mix_source", "mix_bucket").agg(F.count("*").alias("n")))
    sizes = sizes.withColumn("end", F.sum("n").over(by_bucket)).withColumn("first", F.col("end") - F.col("n"))

    weights = weights.select(_named(F.col("source")).alias("mix_source"), F.col("weight").cast("double").alias("weight")).dropDuplicates(["mix_source"])
    range_ = weights.agg(F.min("weight").alias("least"), F.max("weight").alias("most"), F.count("*").alias("n"), F.count("weight").alias("known")).first()
    least, most = (range_.least, range_.most) if range_.n else (1.0, 1.0)
    rest = least if rest is None else float(rest)
    if range_.known < range_.n or not 0 < min(least, rest) <= max(most, rest) < float("inf"):
        raise ValueError("target weights must be positive numbers")
    weight = F.coalesce("weight", F.lit(rest))
    level = F.least(F.floor(F.log2(F.lit(max(most, rest)) / weight)), F.lit(CLASSES - 1)).cast("int")
    sources = sizes.groupBy("mix_source").agg(F.ceil(F.sum("n") / part_rows).alias("parts")).join(weights, "mix_source", "left")
    sources = stored(sources.select("mix_source", "parts", weight.alias("weight"), level.alias("mix_class")))
    classes = sources.groupBy("mix_class").agg(F.sum("weight").alias("weight"), F.sum("parts").alias("parts")).collect()

    # The parts whose first row lies in each bucket. A shift of the deadlines keeps equal sources from being due at once.
    start, stop = F.ceil(F.col("first") / part_rows), F.ceil(F.col("end") / part_rows)
    shift = F.pmod(F.xxhash64("mix_source"), F.lit(1 << 20)) / (1 << 20)
    parts = sizes.where(stop > start).join(sources.drop("parts"), "mix_source").select("*", F.explode(F.sequence(start, stop - 1)).alias("part"))
    total = F.lit(1.0)
    for own in classes:
        total = F.when(F.col("mix_class") == own.mix_class, own.weight).otherwise(total)
    parts = parts.withColumn("due", (F.col("part") + 1 - shift) / F.col("weight")).withColumn("total", total)
    parts = parts.withColumn("slice", F.floor(F.col("due") * F.col("total") / ROWS_PER_BUCKET)).select("mix_source", "mix_bucket", "part", "mix_class", "due", "total", "slice")
    slices = parts.groupBy("mix_class", "slice").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("mix_class").orderBy("slice")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("mix_class", "slice").orderBy("due", "mix_source", "part"))
    ranked = parts.withColumn("rank", within).join(slices.select("mix_class", "slice", earlier.alias("earlier")), ["mix_class", "slice"])
    rank = F.col("earlier") + F.col("rank")
    place = rank - 1 + _parts_before(rank / F.col("total"), F.col("mix_class"), classes)
    places = ranked.select("mix_source", "mix_bucket", F.struct("part", place.alias("place")).alias("part")).groupBy("mix_source", "mix_bucket")
    places = sizes.join(places.agg(F.sort_array(F.collect_list("part")).alias("parts")), ["mix_source", "mix_bucket"], "left")
    # The first rows of a bucket may belong to a part that starts in an earlier one.
    begun = F.last(F.element_at("parts", -1)["place"], ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    places = places.select("mix_source", "mix_bucket", "first", start.alias("start"), F.col("parts.place").alias("places"), begun.alias("begun"))

    number = F.col("first") + F.row_number().over(Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_hash")) - 1
    numbered = rows.join(places, ["mix_source", "mix_bucket"]).withColumn("number", number)
    at = (F.floor(F.col("number") / part_rows) - F.col("start")).cast("int")
    position = F.when(at < 0, F.col("begun")).otherwise(F.get("places", at)) * part_rows + F.col("number") % part_rows
    return numbered.select("row.*", position.cast("bigint").alias(output)).orderBy(output)
