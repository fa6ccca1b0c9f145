"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import near_duplicates as near_duplicates_module
from pricewise.llm.components import connected_components
from pricewise.llm.near_duplicates import ROWS, _compare_blocks, bands_for, drop_near_duplicates, near_duplicates

from .conftest import plain_words


def plain_groups(rows, n, percent):
    sets = []
    for doc_id, text in rows:
        words = plain_words(text)
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}
        sets.append((doc_id, grams))
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(set)
    for i, (_, grams) in enumerate(sets):
        for gram in grams:
            holders[gram].add(i)
    for i, (_, grams) in enumerate(sets):
        for j in {j for gram in grams for j in holders[gram] if j > i}:
            both = len(grams & sets[j][1])
            if 100 * both >= percent * len(grams | sets[j][1]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        r = root(i)
        if doc_id is not None:
            least[r] = min(least.get(r, doc_id), doc_id)
    out = []
    for i, (doc_id, grams) in enumerate(sets):
        component = least.get(root(i)) if grams else doc_id
        out.append((doc_id, len(grams), component, doc_id == component))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_equals_all_pairs_on_documents(sf_docs, words, percent):
    expected = plain_groups([(r.doc_id, r.text) for r in sf_docs.collect()], words, percent)
    assert rows_of(near_duplicates(sf_docs, words, percent)) == expected


def test_large_group_of_edited_copies_and_odd_rows(spark):
    # Invented texts: edited copies of one text, some similar only to some of the others.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        text = list(base)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        rows.append((1000 + i, " ".join(text)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "Two words"), (5, "two  WORDS"), (None, "two words"), (None, "alone"), (5, "two words"), (6, "É a"), (7, "é a")]
    rows += [(8, "long " * 30000), (9, "long " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert rows_of(near_duplicates(docs, 3, 85)) == plain_groups(rows, 3, 85)


def test_pair_is_compared_though_short_minima_agree_in_an_earlier_band(spark):
    # Both sets are in the bucket of a later band; cut to 8 bits, their minima of earlier bands look equal too.
    members = spark.createDataFrame([(7, node, node, 20) for node in (1, 2)], "bucket long, node long, component long, n_shingles long")
    minima = bytearray(bands_for(85) * ROWS)
    sets = spark.createDataFrame([(node, minima, list(range(20))) for node in (1, 2)], "node long, minima binary, shingles array<long>")
    assert [tuple(r) for r in _compare_blocks(members, sets, 85).collect()] == [(2, 1)]


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_pairs_share_a_wide_key(percent):
    rng = np.random.default_rng(4)
    total, keys = bands_for(percent) * ROWS, 32
    rows = near_duplicates_module.wide_rows(percent, keys, 0.01)
    assert near_duplicates_module.wide_rows(percent) > ROWS
    equal = rng.random((20000, total)) < percent / 100
    deals = np.concatenate([rng.permutation(total)[: total // rows * rows].reshape(-1, rows) for _ in range(keys)])[:keys]
    assert np.any([equal[:, key].all(axis=1) for key in deals], axis=0).mean() > 0.985


def test_texts_that_share_boilerplate_are_told_apart(spark, monkeypatch):
    # Invented texts: all share a long passage, and a few of them are edited copies of each other.
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(300):
        own = [f"x{rng.randrange(10**6)}" for _ in range(70)]
        rows.append((i, " ".join(passage + own)))
        if i % 10 == 0:
            own[rng.randrange(70)] = "edited"
            rows.append((1000 + i, " ".join(passage + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4)
    largest, split = [], near_duplicates_module._split_crowded

    def counted(members, minima, percent):
        found = split(members, minima, percent)
        largest.append([df.groupBy("bucket").count().agg(F.max("count")).first()[0] for df in (members, found)])
        return found

    monkeypatch.setattr(near_duplicates_module, "_split_crowded", counted)
    assert rows_of(near_duplicates(docs, 3, 85)) == plain_groups(rows, 3, 85)
    ((before, after),) = largest
    assert before > 4 * near_duplicates_module.CROWDED >= after


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    assert drop_near_duplicates(docs).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (2, "a b c d e f g", "y"), (7, "other text of some more words", None), (8, None, "n"), (9, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, node string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
