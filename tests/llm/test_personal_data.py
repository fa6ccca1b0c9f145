"""Personal data against the plain patterns, and repeats that only the model finds. All data is made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricewise.llm.personal_data import find_personal_data, fit_personal_data, mask_personal_data, plain_spans

CARD = "4111 1111 1111 1111"


def slow_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([*"@.+-_% ()x0123459é", "a@b.cc", "1.2.3.4", "+1 (555) 010-9999", CARD, "0255", "\n"]), max_size=25).map("".join))
def test_patterns_match_their_plain_form(text):
    assert plain_spans(text) == slow_spans(text)


def test_long_texts_take_linear_time():
    for part in ("1", "a", "@", "+1", "1.", "a@", "+1 ", "a@b."):
        plain_spans(part * (300_000 // len(part)))


ROWS = [
    (1, f"Pay with {CARD} please. Later: card 4111.1111.1111.1111 again."),
    (2, "Call +1 (555) 010-9999 or, at night, 555/010/9999. Not 20240101 though."),
    (3, "Nothing here but 4111.1111.1111.1111 and 123456789012."),
    (4, None), (5, ""), (6, "éé x@y.org é"), (None, "1.2.3.4"), (6, "éé x@y.org é"),
]


def test_repeats_in_other_spellings_are_found_and_masked(spark, sf_docs):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 as spans")
    model = fit_personal_data(sf_docs)
    rows = {(r.doc_id): r for r in find_personal_data(docs, model).collect()}
    assert rows[1].base == "card:9:28" and rows[1].spans == "card:9:28,card:49:68"
    assert rows[2].base == "phone:5:22" and rows[2].spans == "phone:5:22,phone:37:49"
    assert rows[3].spans == rows[4].spans == rows[5].spans == "" and rows[6].spans == "email:3:10" and rows[None].n_ip == 1
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, model).collect()}
    assert masked[1] == "Pay with [CARD] please. Later: card [CARD] again." and masked[4] is None and masked[6] == "éé [EMAIL] é"
    assert masked[3] == ROWS[2][1]


def test_every_repeat_is_found_however_many_there_are(spark, sf_dir):
    model = fit_personal_data(spark.read.parquet(sf_dir.replace("sf0.01", "sf0.1") + "/documents.parquet"))
    again = " or 555/010/9999"
    texts = ["+1 (555) 010-9999" + again * n for n in (3, 15, 100)] + [again * 20 + " is +1 (555) 010-9999" + again * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans.split(",") for r in find_personal_data(docs, model).collect()}
    assert [len(found[i]) for i in range(4)] == [4, 16, 101, 41]
    assert all(span.startswith("phone:") for spans in found.values() for span in spans)


def test_repeats_beside_other_numbers_are_found(spark, sf_dir):
    model = fit_personal_data(spark.read.parquet(sf_dir.replace("sf0.01", "sf0.1") + "/documents.parquet"))
    sure, again = "+1 (555) 010-9999, ", "555/010/9999"
    texts = {f"{again} 24 hours": [again], f"12 {again}": [again], f"{again} {again} 7 days": [again] * 2, f"1/{again} 3": [f"1/{again}"], "555/010/9998 24 hours": [], "24 0109999": []}
    docs = spark.createDataFrame([(i, sure + text) for i, text in enumerate(texts)], "doc_id long, text string")
    for row in find_personal_data(docs, model).collect():
        text, expected = list(texts.items())[row.doc_id]
        spans = [tuple(map(int, span.split(":")[1:])) for span in row.spans.split(",")[1:]]
        assert [(sure + text)[a:b] for a, b in spans] == expected


def test_clean_documents_get_no_more_than_their_matches(sf_docs):
    found = find_personal_data(sf_docs, fit_personal_data(sf_docs)).collect()
    assert sum(r.base != "" for r in found) > 10
    assert all(r.spans == "" for r in found if r.base == "")


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(none, fit_personal_data(none)).collect() == []
