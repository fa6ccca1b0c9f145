"""The queries over whole tables: folds, digests and counts, odd rows, and empty tables. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from pricewise.llm import queries
from pricewise.llm.urls import judge_urls

from .conftest import plain_words
from .test_personal_data import CARD, slow_spans

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, position long, spans string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
OF_DOCUMENTS = ["text_probabilities", "personal_data", "near_duplicate_groups", "toxicity_scores", "document_tokens", "source_mix", "infilled_documents"]
OTHERS = ["benchmark_copies", "page_texts", "similar_vectors", "nearest_vectors", "whitened_vectors"]


def some_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("grain oats nut honey salt bar crisp seed berry milk").strip() + str(rng.randrange(40)) for _ in range(n))


ITEM = some_words(999, 30)
TEXTS = [some_words(i, 60) for i in range(80)]
TEXTS += [TEXTS[0], TEXTS[1] + " more", some_words(7, 20) + " " + ITEM, None, "", " \n ", f"mail a@b.org or pay {CARD} from 10.0.0.1", "word " * 200_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = {
        "documents": [(i, text, None, [None, "a", "b"][i % 3], len(text or ""), 5, "kept") for i, text in enumerate(TEXTS)],
        "labels": [(i, 1, int(i % 20 == 0)) for i in range(60)],
        "benchmark": [(1, ITEM), (2, None)],
        "pages": [(1, "http://x.org", "<article>Text</article>"), (2, None, None)],
        "embeddings": [(i, [float(i % 7), 1.0, float(i % 3)], 0) for i in range(120)] + [(500, None, 0)],
    }
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize("name", OF_DOCUMENTS)
def test_every_document_has_one_row(spark, folder, name):
    found = [r.doc_id for r in getattr(queries, name)(spark, folder).collect()]
    assert sorted(found) == list(range(len(TEXTS)))


@pytest.mark.parametrize("name", OF_DOCUMENTS + OTHERS)
def test_empty_tables_give_no_rows(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).collect() == []


def test_probabilities_learn_from_six_of_seven_folds(spark, folder):
    found = {r.doc_id: r for r in queries.text_probabilities(spark, folder).collect()}
    train = [i for i in range(len(TEXTS)) if fold(i, 7) != 2]
    assert {i for i, r in found.items() if not r.held_out} == set(train)
    assert {r.train_tokens for r in found.values()} == {sum(len(plain_words(TEXTS[i])) + 1 for i in train)}


def test_digests_of_personal_data(spark, folder):
    names = ("email", "ip", "card", "phone")
    for r in queries.personal_data(spark, folder).collect():
        spans = slow_spans(TEXTS[r.doc_id] or "")
        listed = ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(kind == k for _, kind, _ in spans) for k in range(4))


def test_toxicity_folds_and_threshold(spark, folder):
    for r in queries.toxicity_scores(spark, folder).collect():
        assert r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_pipeline_keeps_clean_documents_and_all_columns(spark, folder, empty_folder):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(kept) >= set(range(2, 80)) - {i for i in range(60) if i % 20 == 0}
    assert 82 not in kept and (0 in kept) + (80 in kept) <= 1 and len({1, 81} & set(kept)) <= 1
    assert {(r.position, r.spans) for r in kept.values()} == {(5, "kept")}
    assert kept[86].text == "mail [EMAIL] or pay [CARD] from [IP]" and kept[86].n_chars == len(kept[86].text)
    assert corpus_pipeline.run(spark, empty_folder).collect() == []


def plainly_judged(url, rules, listed):
    def split(url):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
        host, slash, path = rest[:end].partition("/")
        return host.lower(), slash + path

    def plain(url):
        host, path = split(url)
        return host.removeprefix("www.") + path.rstrip("/")

    host, path = split(url)
    fits = [(len(h) + len(p), len(h), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[3]
    return host, path, None, "block" if plain(url) and plain(url) in {plain(x) for x in listed} else "allow"


def test_urls_equal_a_plain_search_of_all_rules(spark):
    rng = random.Random(5)
    hosts = ["a.org", "b.a.org", "www.a.org", "ba.org", "c.com", "org"]
    paths = ["/", "/x", "/x/", "/x/y", "/xy", ""]
    rules = [(h, p, v) for h in hosts for p in paths[:-1] for v in ("allow", "block") if rng.random() < 0.2]
    urls = [f"{s}://{h}{p}{end}" for s in ("http", "HTTPS") for h in [*hosts, "d.net", "WWW.D.net"] for p in paths for end in ("", "?q=/x", "#x")] + [None, "", "://", "a.org/x"]
    listed = rng.sample([url for url in urls if url], 30)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), spark.createDataFrame([(x,) for x in listed], "url string"))
    for r in found.collect():
        assert (r.host, r.path, r.rule, r.verdict) == plainly_judged(urls[r.page_id], rules, listed), urls[r.page_id]
