"""Toxicity, decontamination and the whole pipeline. Insults and items are made up."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from pricewise.llm.decontamination import _parts, contaminated_documents, drop_contaminated
from pricewise.llm.toxicity import fit_toxicity, score_toxicity


def test_held_out_toxicity(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter("doc_id % 3 <> 1"))
    rows = score_toxicity(docs, model).join(labels, "doc_id").filter("doc_id % 3 = 1").select("score", "toxic").collect()
    toxic, clean = ([r.score >= 0.7 for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(toxic) / len(toxic) > 0.8 and sum(clean) / len(clean) < 0.01


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (1, "x", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels), "score_").collect()
    assert len(rows) == 3 and all(0 <= r.score_ < 0.7 for r in rows)


def test_a_phrase_that_many_items_share_is_no_seed(spark):
    # Made up: all items open with the same question; documents hold it alone, or an item with every fourth word changed.
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10**6)}"
    phrase = "which of the following statements about the text is true".split()
    items = [phrase + [word() for _ in range(20)] for _ in range(5000)]
    rows = [(i, [word() for _ in range(200)] + phrase + [word() for _ in range(200)]) for i in range(300)]
    rows += [(1000 + i, [word() for _ in range(60)] + [w if k % 4 else word() for k, w in enumerate(items[i])]) for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9000 + i, " ".join(phrase)) for i in range(70)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark.filter("item_id < 9000")).collect()}
    assert found == {(1000 + i, i) for i in range(100)}
    # Items that consist of common n-grams only are found by them all the same.
    assert contaminated_documents(docs, benchmark).filter("item_id >= 9000 and score = 1").count() == 300 * 70
    seeds = next(_parts(benchmark, 3))
    assert np.unique(seeds.grams, return_counts=True)[1].max() <= 70


def test_edited_copies_of_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item, filler = [word() for _ in range(40)], [word() for _ in range(300)]
    edited = [w if i % 9 else word() for i, w in enumerate(item)]
    rows = [(1, filler[:90] + item + filler[90:]), (2, filler[:50] + edited), (3, filler), (4, filler[:50] + item[:8]), (5, edited[:20] + ["new"] + edited[20:])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows] + [(6, None), (None, "")], "doc_id long, text string")
    items = spark.createDataFrame([(70, " ".join(item)), (71, None), (72, ""), (None, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()} == {(1, 70), (2, 70), (5, 70)}
    assert sorted(str(r.doc_id) for r in drop_contaminated(docs, items).collect()) == ["3", "4", "6", "None"]
    assert contaminated_documents(docs, items.limit(0)).collect() == contaminated_documents(docs.limit(0), items).collect() == []


def test_copies_with_many_words_changed_are_found(spark):
    # Invented items and copies; the exact copies make the n-grams that survive editing the commoner ones.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(40)] for _ in range(30)]
    rows = [(i, [word() for _ in range(60)] + item) for i, item in enumerate(items)]
    rows += [(100 + i, [word() for _ in range(60)] + [w if k % (4 + i % 3) else word() for k, w in enumerate(item)]) for i, item in enumerate(items)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(i, i % 100) for i, _ in rows}
    assert drop_contaminated(docs, benchmark).count() == 0


def test_pipeline_over_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    cleaned = corpus_pipeline.run(spark, odd_dir)
    assert cleaned.columns == [*docs.columns, "position"]
    assert 0.5 * docs.count() < cleaned.count() < docs.count()
    assert cleaned.filter("n_chars <> char_length(text)").count() == 0
