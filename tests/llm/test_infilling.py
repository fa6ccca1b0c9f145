"""Fill-in-the-middle texts against a plain version on made-up texts and on whole documents."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from pricewise.llm import queries
from pricewise.llm.infilling import fill_in_middle, restored

UNIT = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def plainly_cut(key, text, unit="line", percent=100, suffix_first=50, seed=7):
    text = text or ""
    units = re.findall(UNIT[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made up: line ends of all kinds, characters of one to four bytes, sentinels whole and in pieces.
ODD = [
    None, "", "\n", "\n\n", "a", "a\n", "\na", "a\nb\nc", "é\n漢字\n🙂🙂\nz", "\r\n\r\n", "x<P>y", "<S>", "a<M>\n", "<\nP>\n<\nS", "<P\n>\n<S\n>", "\0\n\0",
    "\n" * 1000, "🙂\n" * 9 + "🙂", "word " * 50_000 + "\nend", "é" * 17,
]


@pytest.mark.parametrize("unit", ["line", "character"])
def test_odd_texts_are_cut_as_stated(spark, unit):
    rows = [(key, text) for key, text in enumerate(ODD * 5)] + [(None, "a\nb\nc\n")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = fill_in_middle(docs, unit=unit, percent=80)
    back = found.withColumn("back", restored(F.col("infilled.output"), F.col("infilled.form"))).collect()
    assert len(back) == len(rows)
    for row in back:
        assert tuple(row.infilled) == plainly_cut(row.doc_id, row.text, unit, percent=80)
        assert row.back == (row.text or "")
    assert {row.infilled.form for row in back} == {"plain", "psm", "spm"}


def test_other_columns_stay_and_clashing_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "a\nb", "mine", 2.0)], "doc_id int, text string, infilled string, draws double")
    row = fill_in_middle(docs).first()
    assert (row.infilled, row.draws) == ("mine", 2.0) and tuple(row.infilled_) == plainly_cut(1, "a\nb")


def test_no_documents_give_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("sentinels", [("<P>", "<P>x", "<M>"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c"), ("a", "a", "b")])
def test_sentinels_that_could_not_be_found_again_are_refused(spark, sentinels):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"), sentinels=sentinels)


def test_whole_documents(spark, sf_dir, sf_docs):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {row.doc_id: row.text for row in sf_docs.select("doc_id", "text").collect()}
    found = queries.infilled_documents(spark, sf_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        *same, output = plainly_cut(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output_sha256) == (*same, digest(output))
        assert row.restored_sha256 == digest(texts[row.doc_id] or "")
