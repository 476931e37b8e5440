"""Each stage of the corpus pipeline on small made-up documents, with columns named like those that the operators add."""

import random

import pytest

import corpus_pipeline as pipeline
from convoy.llm import queries

CLASHING = ("score", "predicted", "n_lines", "n_dropped", "n_bytes", "n_removed", "n_spans", "remaining", "document", "kept")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)
RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(900)]


def sentence(n):
    return " ".join(RNG.choices(WORDS, k=n))


PASSAGE, LINE = sentence(60), sentence(12)
CLEAN = [sentence(80) for _ in range(12)]
TEXTS = [*CLEAN, CLEAN[0], CLEAN[1] + " end", f"{sentence(40)}\n{LINE}", f"{sentence(40)}\n{LINE}", f"{sentence(50)} {PASSAGE}",
         f"{PASSAGE} {sentence(50)}", None, ""]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, None if t is None else len(t), *range(-len(CLASHING), 0)) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unlabelled"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def check(done, docs, texts):
    """The stage leaves exactly ``texts``, by id, and all other columns as they were."""
    assert done.columns == docs.columns
    rows = done.collect()
    assert {r.doc_id: r.text for r in rows} == texts and len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[5:] == tuple(range(-len(CLASHING), 0)) and r.lang == "en" and r.source is None
        assert r.n_chars == (None if r.text is None else len(r.text)) or (r.text == "" and not r.n_chars)


def test_documents_stay_where_nothing_is_labelled(spark, docs, unlabelled):
    check(pipeline.drop_toxic(spark, docs, unlabelled), docs, dict(enumerate(TEXTS)))


def test_toxic_documents_go(spark, docs, tmp_path):
    # ``zzinsult`` stands for an insult; the texts are made up.
    many = [(100 + i, f"{sentence(20)} {'zzinsult' if i % 3 == 0 else ''}", "en", None, None, *range(-len(CLASHING), 0)) for i in range(900)]
    spark.createDataFrame([(r[0], 1, int("zzinsult" in r[1])) for r in many], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = pipeline.drop_toxic(spark, docs.unionByName(spark.createDataFrame(many, SCHEMA)), str(tmp_path))
    assert {r.doc_id for r in left.collect()} == set(range(len(TEXTS))) | {r[0] for r in many if "zzinsult" not in r[1]}


def test_repeated_lines_go(spark, docs, unlabelled):
    texts = dict(enumerate(TEXTS)) | {15: TEXTS[15].split("\n")[0]}
    del texts[12], texts[13]  # one line each, which stands in an earlier document
    check(pipeline.drop_repeated_lines(spark, docs, unlabelled), docs, texts)


def test_near_duplicates_go(spark, docs, unlabelled):
    check(pipeline.keep_one_of_near_duplicates(spark, docs, unlabelled), docs, {i: t for i, t in enumerate(TEXTS) if i not in (12, 13)})


def test_repeated_passages_go(spark, docs, unlabelled):
    left = {r.doc_id: r for r in pipeline.drop_repeated_passages(spark, docs, unlabelled).collect()}
    assert set(left) == set(range(len(TEXTS))) - {12} and PASSAGE in left[16].text and PASSAGE not in left[17].text
    assert left[17].remaining == CLASHING.index("remaining") - len(CLASHING) and left[17].n_chars == len(left[17].text)


def test_pages_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
