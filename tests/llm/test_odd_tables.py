"""Empty tables, and tables with further columns named like the operators' own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerscope.llm import (embeddings, language, licenses, prefilter,
                             substrings, suffixes)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, hash long, shard int, copies int, lang_pred string, start int"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows, two of them equal.
    rows = [(i, f"one {i} two three four five six seven eight nine", "en", "s", 50, 1, 2, 3, 4, "x", 5) for i in (1, 2, 3, 3)]
    return spark.createDataFrame(rows, DOCS)


def test_operators_on_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffixes.without_repeated_strings(none).count() == 0
    assert substrings.without_repeats(none).count() == 0
    assert licenses.licence_notices(none, *licenses.train(none)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicates(vectors).count() == 0


def test_a_prefilter_leaves_out_no_match(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) as id", "id * 2 as __place")
    keys = rows.where("id % 3 = 0 or id is null").select("id")
    kept = {r.id for r in prefilter.possible_matches(rows, F.col("id"), keys).collect()}
    wanted = {r.id for r in keys.collect()}
    assert wanted <= kept and len(kept) < len(wanted) + 20
    assert prefilter.possible_matches(rows, F.col("id"), keys.limit(0)).count() == 0


def test_texts_of_number_signs_have_no_language(spark):
    # Made-up texts.
    texts = spark.createDataFrame([(1, "½ ²", "de"), (2, "①", "es"), (3, "ein Wort ½", "de"), (3, "una palabra", "es")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(texts).collect()} == {3}
    assert {r.doc_id: r.lang_pred for r in language.with_language(texts, language.train(texts)).collect() if r.doc_id < 3} == {1: "und", 2: "und"}
