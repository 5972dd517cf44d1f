"""Corpus operators against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from newswire.llm import (
    bpe,
    embedding_dedup,
    html_text,
    language,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    quality_classifier,
    quality_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
SHARED = "This line stands in many documents, word for word."
PROSE = " ".join(f"word{k % 97} and{k} then" for k in range(60))


def documents():
    """Prose, copies, an edited copy, shared lines, short, empty and null texts, null columns; ``size`` clashes with names in use."""
    edited = PROSE.replace("word5 ", "other ", 1)
    texts = [PROSE, PROSE, edited, None, "", "one two", "One  two", "\n\n", "é" * 30 + "  x",
             "a b c d e a b c d e", *[f"{SHARED}\nown {k}" for k in range(6)], f"  {SHARED.upper()}\t\nlast"]
    return [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_shared_lines_stay_in_the_last_document_only(docs):
    kept = by_id(line_dedup.drop_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped"))
    assert [kept[k]["text"] for k in (10, 15)] == ["own 0", "own 5"]
    assert kept[16]["text"].startswith(f"  {SHARED.upper()}") and kept[16]["n_dropped"] == 0
    assert kept[3]["text"] == "" and kept[3]["n_lines"] == 1 and kept[7]["n_lines"] == 3


def test_mix_meets_targets_and_agrees_on_rerun(spark):
    rows = [(k, "w " * (1 + k % 9), "en", None if k % 4 == 3 else f"s{k % 4}", None, 1) for k in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert first.equals(mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True))
    assert (first["taken"] <= 2 * first["size"]).all()
    for _, own in first.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 9


def test_unlabelled_junk_is_drawn_less(spark):
    rows = [(k, PROSE if k % 2 else "# $ % & " * 10 + PROSE[:80], "s") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    taken = mixing.mix_sources(docs, labels, share=0.5).toPandas()
    junk, prose = (taken.loc[taken["doc_id"] % 2 == odd, "copies"].mean() for odd in (0, 1))
    assert junk < 0.5 * prose


def test_counts_of_rules(docs):
    got = by_id(quality_rules.quality_report(docs))
    for doc_id, text, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        inside = {p + d for p, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        assert (got[doc_id]["n_words"], got[doc_id]["word_chars"], got[doc_id]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(inside))
    assert got[0]["kept"] and not got[4]["kept"]


def test_similar_texts_share_a_component(docs):
    got = by_id(ngram_join.near_duplicates(docs))
    assert [got[k]["component_id"] for k in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert (got[3]["n_shingles"], got[3]["component_id"], got[4]["component_id"]) == (0, 3, 4)


def test_one_row_is_left_of_a_repeated_document(spark):
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (3, "other text"), (None, "x"), (None, "x")]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r[0] or 0 for r in kept) == [0, 0, 1, 3]


def test_documents_left_with_blank_lines_go(spark):
    rows = [(k, f"{SHARED}\n\t\n", "en", "s", 1) for k in range(8)] + [(9, "own words", "en", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [r["text"] for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()]
    assert "own words" in kept and all(text.strip() for text in kept)


def test_encoding_is_exact_for_long_and_odd_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        codec = bpe.encoding(f.read())
    for text in [None, "", "   \n\n x", PROSE * 3, "日本   é\x1c a" * 50, "a" * 5000]:
        whole = np.array(codec.encode_ordinary(text or ""), "<u4").tobytes()
        pieces = b"".join(np.array(codec.encode_ordinary(p), "<u4").tobytes() for p in bpe.chunks(text or "", 7))
        assert whole == pieces == bpe.encode_text(codec, text)
        assert bpe.decode_ids(codec, whole).decode() == (text or "")


def test_language_of_unseen_text(spark):
    seen = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    new = spark.createDataFrame([(1, "the hat and the log"), (2, "und die Kunde"), (3, "12 3"), (4, None), (5, "")], "doc_id long, text string")
    got = by_id(language.identify(new, language.train(seen)))
    assert [got[k]["lang_pred"] for k in range(1, 6)] == ["en", "de", "und", "und", "und"]


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.vstack([base, base[:20] + 0.2 * rng.normal(size=(20, 8)), base[:5] * 3])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(100 + k, v) for k, v in enumerate(odd)]
    got = by_id(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile=16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[k]["n_links"] for k in range(len(vectors))] == links.tolist()
    assert all(got[100 + k][1:] == (0, 100 + k, True) for k in range(len(odd)))


def test_vectors_in_many_tiles_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(1, 6)) + 0.3 * rng.normal(size=(150, 6))
    vectors = np.vstack([near, rng.normal(size=(150, 6)), near[:30]]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = by_id(embedding_dedup.near_duplicate_vectors(table, tile=20))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.where(linked, component, len(vectors)).min(axis=1)
    assert [tuple(got[k][1:]) for k in range(len(vectors))] == [
        (int(n) - 1, int(c), k == c) for k, (n, c) in enumerate(zip(linked.sum(axis=1), component))]
    assert tuple(got[None][1:]) == (0, None, True)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_article_without_page_furniture(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='ad'>buy</div><article><h1>Head</h1>"
            "<p>One &amp; <b>tw</b>o<p>three<script>x='</p>'</script><div class=comments>me too</div></article><footer>f</footer>")
    rows = spark.createDataFrame([(1, "http://a.b/c", page, "old"), (2, None, None, None), (3, "x", "", None)],
                                 "page_id long, url string, html string, text string")
    got = by_id(html_text.extract_main_text(rows).select("page_id", "text"))
    assert [got[k]["text"] for k in (1, 2, 3)] == ["Head One & two three", "", ""]


def site_texts(spark, pages):
    rows = [(k, f"http://site.example/{k}", page) for k, page in enumerate(pages)]
    got = by_id(html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
                .select("page_id", "text"))
    return [got[k]["text"] for k in range(len(pages))]


def test_names_with_a_listed_word_do_not_hide_the_article(spark):
    pages = ["<body class='single has-sidebar'><p>One text</p><div class='Sidebar'>links</div></body>",
             "<body class=sidebar><article class='post tag-social-media'><h2 id=related>Head</h2><p>Two</p></article></body>"]
    assert [site_texts(spark, [page]) for page in pages] == [["One text"], ["Head Two"]]


def test_sibling_blocks_that_vary_stay(spark):
    pages = [f"<body><div><h1>Head {k}</h1><p>Lede {k}</p></div><div><p>{f'body {k} ' * 30}</p></div></body>" for k in range(4)]
    pages.append("<body><div><h1>Head 4</h1><p>" + "All of it. " * 40 + "</p></div><div><p>end</p></div></body>")
    for page, text in zip(pages, site_texts(spark, pages)):
        assert text == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_text_on_every_page_of_a_site_goes(spark):
    pages = [f"<body><div><p>Home</p><p>About us</p></div><div><p>Story {k} at length</p><p>Home</p></div>"
             f"<div class=related-posts>More {k}</div></body>" for k in range(5)]
    assert site_texts(spark, pages) == [f"Story {k} at length" for k in range(5)]
    copies = [f"<title>One</title><p>The same article under many addresses.</p><p>{k} views</p>" for k in range(5)]
    assert site_texts(spark, copies)[0] == "The same article under many addresses. 0 views"


def test_patterns_find_identifiers_of_unknown_format(spark):
    # All identifiers are made up for the test.
    rows = [(k, f"please mail to u{k}@mail.example.org now") for k in range(30)] + [(50, "please mail to box-7781/x now"), (51, None)]
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [tuple(s) for s in got[50]["spans"]] == [(0, 15, 25)] and got[50]["seeds"] == []
    assert got[51]["spans"] == [] and len(got[3]["seeds"]) == 1


def test_patterns_with_many_unknown_values(spark):
    # All numbers are made up for the test.
    calls = [f"to order call us +49 30 5550{k:03}" if k % 4 else f"to order call us 49305550{k:03}" for k in range(80)]
    clean = [f"see part number 7{k:06} here" for k in range(80)] + [f"the build was 1.2.{k}.4 today" if k < 20 else f"the build was r{k:06} today" for k in range(80)]
    rows = list(enumerate(calls + clean))
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(len(got[k]["spans"]) == 1 for k in range(80))
    assert all(got[k]["spans"] == got[k]["seeds"] for k in range(80, 240))


def test_classifier_rejects_noise(spark):
    rows = [(k, PROSE if k % 2 else "SPAM!! " * 60, "en", "s") for k in range(40)] + [(40, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, quality int")
    got = by_id(quality_classifier.score_documents(docs, labels))
    assert all(got[k]["kept"] == bool(k % 2) for k in range(40)) and len(got) == 41


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.select("doc_id", none.size.alias("quality"))
    for result in (line_dedup.drop_shared_lines(none), mixing.mix_sources(none), quality_rules.quality_report(none),
                   ngram_join.near_duplicates(none), quality_classifier.score_documents(none, labels),
                   personal_data.find_personal_data(none), language.identify(none, language.train(none))):
        assert result.collect() == []


def test_the_pipeline_hands_texts_to_python_in_small_parts(spark):
    before = spark.conf.get(corpus_pipeline.BATCH_CONF)
    try:
        spark.conf.set(corpus_pipeline.BATCH_CONF, 10_000)
        corpus_pipeline.limit_batches(spark)
        sizes = spark.range(0, 2_500, 1, 1).mapInPandas(lambda parts: (p.count().to_frame("n") for p in parts), "n long")
        assert sorted(r["n"] for r in sizes.collect()) == [500, 1_000, 1_000]
    finally:
        spark.conf.set(corpus_pipeline.BATCH_CONF, before)
