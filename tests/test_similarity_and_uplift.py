"""Similar products and labels, promotions, price ranges and double counting against plain Python over whole tables."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from pricewise.operators import  similarity
from pricewise.plans import jobs
from pricewise.sources import read_inputs

from .test_order_and_planning_reports import mean


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def inputs(spark, request, odd_dir, sf_dir):
    return read_inputs(spark, odd_dir if request.param == "odd" else sf_dir)


def test_products_are_compared_where_they_meet(spark, monkeypatch):
    """Pairs are joined once and not shuffled; tags kept as texts and tags dealt to several tasks give the same pairs."""
    sets = {k: {f"tag {j}" for j in range(9) if (k * 7 + 3) >> j & 1} for k in range(1, 70)}
    products = spark.createDataFrame([(k, ",".join(tags), None) for k, tags in sets.items()], "product_id long, claims string, ingredient_tags string")
    lines = spark.createDataFrame([(k, Decimal(k)) for k in sets], "product_id long, price decimal(10,2)")
    found = similarity.comparable_products(lines, products)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join Inner")[0] and plan.count("Join Inner") == 1
    expected = [(a, b) for a, b in combinations(sets, 2) if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])]
    assert sorted((r.product_a, r.product_b) for r in found.collect()) == expected
    monkeypatch.setattr(similarity, "COMMON_TAGS", 4)
    monkeypatch.setattr(similarity, "TAG_PRODUCTS", 3)
    assert sorted((r.product_a, r.product_b) for r in similarity.comparable_products(lines, products).collect()) == expected


def alike(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 4 or abs(len(a) - len(b)) > 1:
        return a == b
    if len(a) == len(b):
        other = [(x, y) for x, y in zip(a, b) if x != y]
        return len(other) == 1 and all(unicodedata.category(c)[0] == "L" for c in other[0])
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short and unicodedata.category(long[k])[0] == "L" for k in range(len(long)))


def suggestions(labels):
    fields = defaultdict(list)
    for field, label, n in labels:
        core = "".join(c for c in label.lower() if unicodedata.category(c)[0] in "LMN")
        if core:
            fields[field].append((-n, label.encode(), core))
    expected = set()
    for field, own in fields.items():
        own.sort()
        for k, (n, label, core) in enumerate(own):
            best = next((other for other in own[:k] if alike(core, other[2])), None)
            if best:
                expected.add((field, label.decode(), -n, best[1].decode(), -best[0]))
    return expected


def test_label_suggestions_for_odd_spellings(spark):
    # Made-up labels: one letter added, left out, replaced or swapped, digits, short texts, signs only and other scripts.
    labels = ["Illinois", "Ilinois", "Illinoys", "Illiniso", "ILLINOIS ", "Tier 1", "Tier 2", "tier-1", "abc", "abd", "ABC!", "--", "", "Zürich", "Zurich", "北京市区", "北京市", "北京市內", "aaaa", "aaaaa", "aaaaaa", "x1y2", "x1y3", "x12y"]
    rows = [("state", label, 100 - k // 2) for k, label in enumerate(labels)] + [("persona", "Illinois", 1)]
    found = similarity.label_alias_suggestions(spark.createDataFrame(rows, "field string, label string, label_rows long")).collect()
    assert {tuple(r) for r in found} == suggestions(rows)


def test_label_suggestions_look_up_numbers(spark):
    """The many keys of a long label carry its number, not its text, so they are aggregated without sorting whole labels."""
    # Made-up labels.
    rows = [("occasion", "gift hamper for hiking", 9), ("occasion", "gift hamper for hikin", 2), ("state", "gift hamper for hikingg", 1)]
    found = similarity.label_alias_suggestions(spark.createDataFrame(rows, "field string, label string, label_rows long"))
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("occasion", "gift hamper for hikin", 2, "gift hamper for hiking", 9)]


def test_jobs_run_on_folders(spark, odd_dir):
    for job in (jobs.comparable_products, jobs.label_alias_suggestions, jobs.persona_double_counting, jobs.promotion_uplift, jobs.segment_price_confidence):
        assert job(spark, odd_dir).count() > 0
