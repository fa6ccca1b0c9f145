"""Reports on orders, months, pack sizes and launch prices against exact computations in plain Python.

Each report runs over a few made-up lines with known results and over whole tables
of clean lines or master rows, whose own contents are tested elsewhere.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewise.operators import audit, orders, planning, temporal
from pricewise.plans import jobs
from pricewise.sources import read_inputs

EDGES = (10, 20, 30, 50, 80)


def half_away(value, places: int):
    """``value`` rounded half away from zero, from an exact fraction."""
    if value is None:
        return None
    scaled = abs(Fraction(value)) * 10**places
    whole = int(scaled + Fraction(1, 2))
    return Decimal(whole if value >= 0 else -whole).scaleb(-places)


def mean(values):
    return Fraction(sum(map(Fraction, values)), len(values)) if values else None


def band(price) -> int:
    return 1 + sum(price >= edge for edge in EDGES)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def source(spark, request, odd_dir, sf_dir):
    return odd_dir if request.param == "odd" else sf_dir


@pytest.fixture(scope="module")
def lines(spark, source):
    return jobs._clean(spark, source).collect()


@pytest.fixture(scope="module")
def master(spark, source):
    table = jobs._master(spark, source).cache()
    yield table
    table.unpersist()


@pytest.fixture(scope="module")
def rows(master):
    return master.collect()


def bundle_pairs(lines):
    in_order, holding = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for r in lines:
        if r.order_id is not None and r.product_id is not None:
            in_order[r.order_id][r.product_id].append(r)
            holding[r.product_id].add(r.order_id)
    together = defaultdict(list)
    for products in in_order.values():
        for a, b in combinations(sorted(products), 2):
            together[a, b].append((products[a], products[b]))
    found = set()
    for (a, b), shared in together.items():
        own_a, own_b = ([r for pair in shared for r in pair[k]] for k in (0, 1))
        lift = len(shared) * len(in_order) / (len(holding[a]) * len(holding[b]))
        prices = [half_away(mean([r.price for r in own]), 2) for own in (own_a, own_b)]
        found.add((a, b, len(shared), len(holding[a]), len(holding[b]), round(lift, 9), *prices, sum(r.revenue for r in own_a + own_b)))
    return found


@pytest.mark.parametrize("block", [1, 256])
def test_bundle_pairs(spark, source, lines, block):
    found = orders.product_bundle_pairs(jobs._clean(spark, source), block).collect()
    assert len({r[:2] for r in found}) == len(found)
    assert {(*r[:5], round(r.lift, 9), *r[6:]) for r in found} == bundle_pairs(lines)


def test_a_very_large_order_is_dealt_to_many_blocks(spark):
    # Made up: one order of 1,200 products, each at its own price.
    lines = spark.range(1200).selectExpr("1L order_id", "id product_id", "cast(id % 100 as decimal(10,2)) price", "cast(1 as decimal(12,2)) revenue")
    pairs = orders.product_bundle_pairs(lines, block=100)
    assert pairs.agg(F.count("*"), F.count_distinct("product_a", "product_b"), F.min("lift"), F.max("lift")).first()[:] == (719_400, 719_400, 1.0, 1.0)


def test_band_switching(master, rows):
    held = defaultdict(list)
    for r in rows:
        if r.order_id is not None:
            held[r.persona, r.user_id, r.order_id].append(r)
    history = defaultdict(list)
    for (persona, user, order), own in held.items():
        times = [r.timestamp for r in own if r.timestamp is not None]
        if times:
            history[persona, user].append((min(times), order, band(Fraction(sum(r.revenue for r in own)) / sum(r.quantity for r in own))))
    switches, buyers, leaving = Counter(), defaultdict(set), Counter()
    for (persona, user), own in history.items():
        own.sort()
        for before, after in zip(own, own[1:]):
            switches[persona, before[2], after[2]] += 1
            leaving[persona, before[2]] += 1
            buyers[persona, before[2], after[2]].add(user)
    expected = {(*key, n, len(buyers[key]), half_away(Fraction(100 * n, leaving[key[:2]]), 1)) for key, n in switches.items()}
    assert {tuple(r) for r in orders.price_band_switching(master).collect()} == expected


def test_band_switching_across_days_and_within_them(spark):
    day = dt.datetime(2026, 1, 1)
    made_up = [(7, 9, 5, 1), (8, 9, 25, 1), (5, 9, 100, 2), (6, 33, 9, 1), (9, 57, 9, 1), (9, 58, 9, 1), (4, None, 9, 1), (None, 1, 9, 1)]
    rows = [("budget", 1, order, hour and day + dt.timedelta(hours=hour), Decimal(revenue), n) for order, hour, revenue, n in made_up]
    table = spark.createDataFrame(rows, "persona string, user_id long, order_id long, timestamp timestamp_ntz, revenue decimal(12,2), quantity int")
    # Orders 5, 7 and 8 are of one moment and come by number: 50.00, 5.00 and 25.00 a unit; then 9.00 twice.
    found = {tuple(r)[1:5] for r in orders.price_band_switching(table).collect()}
    assert found == {(5, 1, 1, 1), (1, 3, 1, 1), (3, 1, 1, 1), (1, 1, 1, 1)}


def test_reconciliation_follows_master(spark, source, rows, lines):
    i = read_inputs(spark, source)
    steps = audit.master_reconciliation(i.purchases, i.consumer_insights, i.geography_occasion, i.product_metadata).orderBy("step").collect()
    assert [r.name for r in steps] == list(audit.RECONCILIATION_STEPS)
    raw = i.purchases.collect()
    revenue = sum(half_away(Fraction(r.price) * Fraction(r.quantity), 2) for r in raw if None not in (r.price, r.quantity))
    assert tuple(steps[0])[2:] == (len(raw), sum(r.quantity for r in raw if r.quantity is not None), revenue, None, None)
    profiles = Counter(r.user_id for r in i.consumer_insights.collect() if r.persona)
    places = Counter(r.order_id for r in i.geography_occasion.collect() if r.order_id is not None)
    weights = [[1, min(profiles[r.user_id], 1), profiles[r.user_id], profiles[r.user_id] * max(places[r.order_id], 1)] for r in lines]
    for k in range(4):
        assert tuple(steps[k + 1])[2:5] == tuple(sum(w[k] * x for w, x in zip(weights, own)) for own in ([1] * len(lines), [r.quantity for r in lines], [r.revenue for r in lines]))
    assert tuple(steps[5])[2:5] == (len(rows), sum(r.quantity for r in rows), sum(r.revenue for r in rows))
    for before, after in zip(steps, steps[1:]):
        assert (after.lines_change, after.revenue_change) == (after.lines - before.lines, after.revenue - before.revenue)


def test_reconciliation_without_lines(spark, odd_dir):
    i = read_inputs(spark, odd_dir)
    steps = audit.master_reconciliation(i.purchases.limit(0), i.consumer_insights, i.geography_occasion, i.product_metadata).collect()
    assert sorted((r.step, r.lines, r.units, r.revenue) for r in steps) == [(k, 0, 0, 0) for k in range(1, 7)]


def revenue_change(rows):
    months = defaultdict(lambda: defaultdict(lambda: [0, Fraction(0)]))
    for r in rows:
        if r.timestamp is not None:
            own = months[r.timestamp.date().replace(day=1)][r.product_id]
            own[0] += r.quantity
            own[1] += Fraction(r.revenue)
    found = set()
    for past, month in zip(sorted(months), sorted(months)[1:]):
        old, new = months[past], months[month]
        both = [(*old[p], *new[p]) for p in new if p in old]
        r0, u0, r1, u1 = (sum(x[k] for x in both) for k in (1, 0, 3, 2))
        at_old = sum(y * b / a for a, b, y, _ in both)
        parts = (r1 - at_old, r0 * u1 / u0 - r0, at_old - r0 * u1 / u0) if both else (0, 0, 0)
        came, went = sum(new[p][1] for p in new if p not in old), -sum(old[p][1] for p in old if p not in new)
        totals = [half_away(sum(x[1] for x in side.values()), 2) for side in (new, old)]
        found.add((month, past, *totals, *[float(half_away(x, 2)) for x in parts], half_away(came, 2), half_away(went, 2)))
    return found


def test_price_volume_mix(master, rows):
    found = temporal.price_volume_mix(master).collect()
    assert {tuple(r) for r in found} == revenue_change(rows)
    for r in found:
        parts = r.price_effect + r.volume_effect + r.mix_effect + float(r.new_products + r.dropped_products)
        assert abs(float(r.prev_revenue) + parts - float(r.revenue)) < 0.03


def test_price_volume_mix_by_hand(spark):
    # Made up: product 1 sells twice as much at 5 instead of 4, 2 goes, 3 comes, 4 is unchanged; February has no sales.
    made_up = [(1, 1, 10, 40), (1, 2, 1, 7), (1, 4, 10, 60), (3, 1, 20, 100), (3, None, 2, 9), (3, 4, 10, 60)]
    rows = [(dt.datetime(2026, month, 5), product, units, Decimal(revenue)) for month, product, units, revenue in made_up]
    table = spark.createDataFrame(rows, "timestamp timestamp_ntz, product_id long, quantity int, revenue decimal(12,2)")
    march = (dt.date(2026, 3, 1), dt.date(2026, 1, 1), 169, 107, 20.0, 50.0, -10.0, 9, -7)
    assert [tuple(r) for r in temporal.price_volume_mix(table).collect()] == [march]
    assert temporal.price_volume_mix(table.where("month(timestamp) = 1")).collect() == []


PACKS = {
    "6 x 40g": 240, "1kg": 1000, "1 KG": 1000, " 2X 1.5 kg ": 3000, "0.125g": Decimal("0.125"), "12 x 0g": None, "0 x 5g": None, "40": None, "g": None, "x 40g": None,
    "6 * 40g": None, "1.2345g": None, "1234567g": None, "40 g each": None, "40g\n": None, "٣g": None, "1 Kg": None, "40\tg": None, "": None, None: None, 
    "999999x999999.999kg": 999999 * Decimal("999999.999") * 1000,
}


def percentile(prices, share):
    prices = sorted(map(Fraction, prices))
    at = (len(prices) - 1) * Fraction(share)
    low = prices[int(at)]
    return low + (at - int(at)) * (prices[min(int(at) + 1, len(prices) - 1)] - low)


def price_range(own):
    average = half_away(mean([r.price for r in own]), 2)
    return average, half_away(Fraction(average) * Fraction("1.08"), 2), half_away(Fraction(half_away(percentile([r.price for r in own], "0.75"), 2)) * Fraction("0.95"), 2)


@pytest.mark.parametrize("cutoff", ["2026-01-01 00:00:00", "2099-01-01 00:00:00"])
def test_recommendation_backtest(master, rows, cutoff):
    past, later = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.timestamp is not None:
            (past if r.timestamp < dt.datetime.fromisoformat(cutoff) else later)[r.persona].append(r)
    expected = set()
    for persona, own in past.items():
        _, floor, ceiling = price_range(own)
        low, high, after = min(floor, ceiling), max(floor, ceiling), later[persona]
        below, above = (sum(r.quantity for r in after if test(r.price)) for test in (lambda p: p < low, lambda p: p > high))
        units = sum(r.quantity for r in after)
        share = half_away(Fraction(100 * (units - below - above), units), 1) if units else None
        expected.add((persona, floor, ceiling, units, below, units - below - above, above, share, half_away(mean([r.price for r in after]), 2)))
    assert {tuple(r) for r in planning.price_recommendation_backtest(master, cutoff).collect()} == expected


def elasticity(own):
    points = Counter()
    for r in own:
        if r.price > 0:
            points[float(r.price)] += r.quantity
    return -np.polyfit(np.log(list(points)), np.log(list(points.values())), 1)[0] if len(points) >= 3 else None


def test_ladder_gain_over_tables(master, rows):
    units = Counter()
    for r in rows:
        units[band(r.price)] += r.quantity
    filled = sorted(units)
    cliffs = [EDGES[after - 2] for before, after in zip(filled, filled[1:]) if 10 * (units[after] - units[before]) < -3 * units[before]]
    personas = defaultdict(list)
    for r in rows:
        personas[r.persona].append(r)
    found = {r.persona: r for r in planning.price_ladder_gain(master).collect()}
    assert set(found) == set(personas) | {None}
    projected = 0.0
    for persona, own in personas.items():
        average, floor, _ = price_range(own)
        launch = min([edge - Decimal("0.01") for edge in cliffs if average < edge <= floor], default=floor) if persona in planning.TARGET_PERSONAS else None
        slope, revenue = elasticity(own), sum(r.revenue for r in own)
        future = float(revenue) * float(launch / average) ** (1 - slope) if launch is not None and slope is not None and average else float(revenue)
        r = found[persona]
        assert (r.actual_avg_price, r.launch_price, r.current_revenue) == (average, launch, revenue)
        assert r.elasticity is None if slope is None else math.isclose(r.elasticity, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.projected_revenue, future, rel_tol=1e-6)
        assert math.isclose(r.gain_pct, 100 * (future / float(revenue) - 1), abs_tol=1e-4)
        projected += future
    total = sum(r.revenue for r in rows)
    assert found[None].current_revenue == total and math.isclose(found[None].gain_pct, 100 * (projected / float(total) - 1), abs_tol=1e-4)


def test_a_launch_price_stays_below_a_sharp_drop(spark):
    # Made up: the mean is 19.00 and its floor 20.52; demand falls from 100 units below 20 to 2 above.
    rows = [("budget", Decimal(price), units, Decimal(price) * units) for price, units in ((18, 60), (19, 40), (20, 2))]
    table = spark.createDataFrame(rows, "persona string, price decimal(10,2), quantity int, revenue decimal(12,2)")
    found = {r.persona: r for r in planning.price_ladder_gain(table).collect()}
    assert (found["budget"].actual_avg_price, found["budget"].launch_price) == (Decimal("19.00"), Decimal("19.99"))
    assert planning.price_ladder_gain(table, personas=[]).where("launch_price is not null").count() == 0
    assert planning.price_ladder_gain(table.limit(0)).collect() == []


def test_revenue_curve_says_how_many_sales_support_it(master, rows):
    curve = {r.candidate_price: r.lines_near for r in planning.revenue_index_curve(master).collect()}
    near = Counter(math.floor(r.price + Decimal("0.5")) for r in rows)
    assert curve == {float(price): near[price] for price in range(1, 201)}
