"""Texts without words and very long ones; all of them are made up here."""

from __future__ import annotations

import time

from newswire.llm import mixing, personal_data, quality_rules

SCHEMA = "doc_id long, text string, source string"


def test_texts_without_words_can_be_mixed_and_judged(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, "a"), (3, " \n", None), (4, "word " * 60, "a")], SCHEMA)
    taken = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect()}
    assert taken[1] == taken[2] == taken[3] == 0 and taken[4] > 0
    assert quality_rules.keep_good_documents(docs).count() == 0


def test_long_runs_of_digits_take_linear_time():
    began = time.perf_counter()
    for text in ("0" * 5000 + "1.2.3.4", "7" * 300_000, "a1b2c3," * 100_000, "x" * 300_000 + " id 1234567"):
        found = list(personal_data.with_contexts(text))
        assert found
    assert time.perf_counter() - began < 20
    assert list(personal_data.with_contexts("0" * 5000 + "1.2.3.4"))[0][:3] == (1, 0, 5007)


def test_context_is_made_of_whole_words():
    word = "w" * 200
    assert [p for *_, p in personal_data.with_contexts(f"{word} id 12345678")] == [f"{word} id"]
    value = "k" * 300 + "1"
    assert [(a, b) for _, a, b, _ in personal_data.with_contexts(f"ab cd {value}")] == [(6, 307)]


def test_headings_that_recur_in_articles_stay(spark):
    from newswire.llm import html_text

    page = "<body><div>Site menu</div><article><h2>Ingredients</h2><p>{0} eggs and flour {0}</p><h2>Method</h2><p>Stir {0} times</p></article></body>"
    pages = spark.createDataFrame([(f"http://cook.example/{k}", page.format(k), "x", "y") for k in range(5)],
                                  "url string, html string, host string, template string")
    got = {r["url"]: r for r in html_text.extract_main_text(pages).collect()}
    assert got["http://cook.example/3"]["text"] == "Ingredients 3 eggs and flour 3 Method Stir 3 times"
    assert got["http://cook.example/3"]["host"] == "x" and html_text.extract_main_text(pages.limit(0)).count() == 0
