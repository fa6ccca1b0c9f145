"""Token counts against a search over all segmentations of single words."""

from __future__ import annotations

import os
from functools import cache

from sentencepiece import SentencePieceProcessor

from pricewise.llm.token_counts import SPACE, Unigram, count_tokens, fit_vocabulary

PIECES = {SPACE: -3.0, f"{SPACE}a": -2.5, "a": -2.0, "b": -2.2, "ab": -3.1, "aba": -4.0, "c": -5.0, f"{SPACE}ab": -3.3, "bc": -6.0}


def plain_count(word, pieces):
    byte = min(pieces.values()) - 1

    @cache
    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        options = [(size * byte + best(text[1:])[0], size + best(text[1:])[1])]
        options += [(pieces[text[:k]] + best(text[k:])[0], 1 + best(text[k:])[1]) for k in range(1, len(text) + 1) if text[:k] in pieces]
        return max(options, key=lambda x: round(x[0], 9))

    return best(SPACE + word)[1]


def test_equals_plain_search(spark):
    rows = [(1, "ab aba\tabab  cab"), (2, "éa abcabc"), (3, None), (4, ""), (None, " a "), (1, "ab aba\tabab  cab"), (5, "ab" * 50_000)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), Unigram(PIECES)).collect()
    expected = [(i, len((t or "").split()), sum(plain_count(w, PIECES) for w in (t or "").split())) for i, t in rows[:-1]]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_tokens)) for r in found if r.doc_id != 5)


def test_counts_are_close_to_those_of_the_tokenizer(spark, sf_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    found = count_tokens(sf_docs, fit_vocabulary(sf_docs, path)).toPandas().set_index("doc_id").n_tokens
    exact = {r.doc_id: sum(map(len, tokenizer.encode((r.text or "").split()))) for r in sf_docs.select("doc_id", "text").collect()}
    errors = [abs(found[i] - n) / n for i, n in exact.items() if n > 50]
    assert abs(found.sum() / sum(exact.values()) - 1) < 0.03 and sorted(errors)[len(errors) // 2] < 0.03


def test_a_vocabulary_without_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert fit_vocabulary(spark.createDataFrame([(1, None)], "doc_id long, text string"), path).counts(["and"]) == [1]
