"""Text probabilities against counts taken in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest

from pricewise.llm import language_model
from pricewise.llm.language_model import fit_language_model, held_counts, pairs, score_texts
from pricewise.llm.words import Words

from .conftest import plain_words

TRAIN = [(1, "The cat sat on the mat"), (2, "the CAT ran"), (3, None), (4, ""), (4, "the cat\tsat"), (None, "a b")]
OTHERS = [(9, "the dog sat"), (10, None), (11, "zebra " * 30000), (None, "the"), (9, "the dog sat")]


def test_word_scores_are_exact_and_unknown_words_count(spark):
    train = spark.createDataFrame(TRAIN, "doc_id long, text string")
    counts = Counter(token for _, text in TRAIN for token in [*plain_words(text), None])
    total, size = sum(counts.values()), len(counts)
    model = fit_language_model(train)
    assert (model.n_tokens, model.n_words) == (total, size)
    rows = score_texts(spark.createDataFrame(OTHERS, "doc_id long, text string"), model).collect()
    expected = []
    for doc_id, text in OTHERS:
        tokens = [*plain_words(text), None]
        base = sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in tokens)
        expected.append((str(doc_id), len(tokens), sum(t in counts for t in tokens), round(base, 6)))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == sorted(expected)
    assert all(r.score <= 0 for r in rows)


def step_mean(n: int) -> float:
    """What the filter gives back for a count."""
    return 2.0 ** int(math.log2(n)) * 2 * math.log(2) - 0.5


def test_counts_come_back_from_the_filter(spark):
    docs = spark.createDataFrame([(i, "often " * 40 + f"once{i}") for i in range(50)], "doc_id long, text string")
    words = Words(pa.array(["often often once7 often"]))
    _, keys = pairs(words.text, words.hashes())
    found = held_counts(fit_language_model(docs).part(0, 1), keys)
    assert found.tolist() == pytest.approx([step_mean(50), step_mean(50 * 39), 0, 0])


def smoothed(train, texts, most_exact):
    """Scores from plain counters."""
    counts, followed = Counter(), Counter()
    for text in train:
        own = ["<s>", *plain_words(text), None]
        counts.update(own)
        followed.update(zip(own, own[1:]))
    total = sum(counts.values()) - counts["<s>"]
    share = sum(n for n in followed.values() if n > 2) / (total + 1)
    frequent = max(1, -(-total // most_exact))
    for text in texts:
        own, score = ["<s>", *plain_words(text), None], 0.0
        for before, word in zip(own, own[1:]):
            n, context = followed[before, word], counts[before]
            if n >= 2:
                context = context if context >= frequent else step_mean(context)
                score += math.log10(share * step_mean(n) / max(context, step_mean(n)))
            else:
                score += math.log10((1 - share) * (counts[word] + 1) / (total + len(counts)))
        yield score


@pytest.mark.parametrize("part_bytes", [64 << 20, 32])
@pytest.mark.parametrize("most_exact", [1 << 20, 20])
def test_scores_equal_plain_ones_with_one_part_or_many(spark, monkeypatch, part_bytes, most_exact):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    monkeypatch.setattr(language_model, "MOST_EXACT", most_exact)
    train = ["the cat sat"] * 4 + ["a dog ran off"] * 3 + [f"word{i} word{i + 1}" for i in range(60)] + ["the dog sat on"]
    texts = ["the cat sat", "a dog sat", "never seen", "word7 word8 the", "", "the cat sat", None]
    model = fit_language_model(spark.createDataFrame(list(enumerate(train)), "doc_id long, text string"))
    found = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx(list(smoothed(train, texts, most_exact)), abs=1e-9)
    assert [r.n_tokens for r in found] == [4, 4, 3, 4, 1, 4, 1]


def test_pairs_help_on_unseen_texts(spark, sf_docs):
    docs = sf_docs.select("doc_id", "text")
    model = fit_language_model(docs.filter("doc_id % 7 <> 2"))
    total = score_texts(docs.filter("doc_id % 7 = 2"), model).groupBy().sum("base_score", "score").first()
    assert total["sum(score)"] > total["sum(base_score)"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(none)
    assert score_texts(none, model).collect() == []
    assert score_texts(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().base_score == 0
