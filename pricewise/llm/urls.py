"""Allow and block lists for URLs of any length, behind a blocked Bloom filter.

A list has rules (a host with all its subdomains and a beginning of the path) and
single canonical URLs. Both go into one filter. Only URLs with a possible hit meet
the lists in an exact hash join, which removes the filter's false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bloom
from .components import join_spread
from .store import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for a page's URLs: no scheme, ``www.``, query, fragment or slash at the end."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def _rule_key(host: Column, path: Column) -> Column:
    return F.xxhash64(F.lit("rule"), host, path)


def _url_key(url: Column) -> Column:
    return F.xxhash64(F.lit("url"), url)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``listed``, ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path``, ``verdict``: a rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins (then
    the longest host; of equal rules, ``block``). A URL that no rule fits is
    blocked if its canonical form is in ``listed`` (``url``), else allowed.
    Null and malformed URLs have an empty host and path. Rows with nulls in
    ``rules`` or ``listed`` are ignored.
    """
    rules = rules.dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.select(canonical(host_of("url"), path_of("url")).alias("found")).filter("found <> ''").distinct()
    lengths = sorted(row.n for row in rules.select(F.length("path").alias("n")).distinct().collect())
    keys = stored(rules.select(_rule_key(F.col("host"), F.col("path")).alias("key")).unionByName(listed.select(_url_key(F.col("found")).alias("key"))))
    shared = pages.sparkSession.sparkContext.broadcast(bloom.build(keys, keys.count()))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    fits = F.flatten(F.transform("hosts", lambda host: F.transform("starts", lambda n: F.struct(host.alias("host"), F.substring("path", F.lit(1), n).alias("path")))))
    parsed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), host_of("url").alias("host"), path_of("url").alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tries = batch.column("tries")
            row = np.repeat(np.arange(batch.num_rows), tries.value_lengths().to_numpy(zero_copy_only=False))
            hit = np.zeros(batch.num_rows, bool)
            hit[row[shared.value.contains(tries.flatten().to_numpy(zero_copy_only=False))]] = True
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hit)], ["page_id", "host", "path", "hit"])

    tries = F.concat(F.transform("fits", lambda x: _rule_key(x["host"], x["path"])), F.array(_url_key(canonical(F.col("host"), F.col("path")))))
    tried = parsed.withColumn("hosts", hosts).withColumn("starts", starts).withColumn("fits", fits).select("page_id", "host", "path", tries.alias("tries"))
    passed = stored(tried.mapInArrow(run, "page_id bigint, host string, path string, hit boolean"))

    maybe = passed.filter("hit").select("host", "path").distinct()
    each = maybe.withColumn("hosts", hosts).withColumn("starts", starts).select("host", "path", F.explode(fits).alias("try"))
    named = rules.select(F.struct("host", "path").alias("try"), "verdict")
    order = F.struct(F.length("try.host") + F.length("try.path"), F.length("try.host"), F.concat("try.host", "try.path").alias("rule"), "verdict")
    best = each.join(named, "try").groupBy("host", "path").agg(F.max(order).alias("best"))
    exact = maybe.join(best, ["host", "path"], "left").withColumn("found", canonical(F.col("host"), F.col("path"))).join(listed.withColumn("listed", F.lit(True)), "found", "left")
    exact = exact.select(F.struct("host", "path").alias("at"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"), "listed")

    hits = join_spread(passed.filter("hit").withColumn("at", F.struct("host", "path")), exact, "at", "page_id").drop("at", "hit")
    others = passed.filter("not hit").drop("hit").withColumns({"rule": F.lit(None).cast("string"), "ruled": F.lit(None).cast("string"), "listed": F.lit(False)})
    found = hits.unionByName(others).withColumn("listed", F.coalesce("listed", F.lit(False)))
    return found.select("page_id", "host", "path", "rule", "listed", F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
