"""The stages of the corpus pipeline, one by one on texts made for them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

GOOD = "A plain sentence with more than ten different words stands here.\nAnd another line follows it."

# Texts in languages that the corpus does not name, and in none.
UNKNOWN = {
    "fi": "Suomen kieli on uralilaisten kielten ryhmään kuuluva kieli, jota puhuvat pääosin suomalaiset. Se on yksi maan virallisista kielistä.",
    "ru": "Русский язык является одним из восточнославянских языков и национальным языком русского народа.",
    "zh": "汉语是世界上使用人数最多的语言之一，也是联合国的工作语言。",
    "consonants": " ".join("".join(random.Random(n).choices("bcdfghjklmnpqrstvwxz", k=6)) for n in range(60)),
    "letter": "q",
}


def rows(spark, texts):
    return spark.createDataFrame([(n, text, len(text or ""), "en", "web") for n, text in enumerate(texts)], "doc_id long, text string, n_chars long, lang string, source string")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_unknown_languages_go_and_clean_texts_stay(spark, sf001):
    documents = pipeline.drop_poor_texts(spark, spark.read.parquet(f"{sf001}/documents.parquet"), sf001)
    added = [(-n - 1, text) for n, text in enumerate([*UNKNOWN.values(), None, "", "12 !?"])]
    unknown = spark.createDataFrame(added, "doc_id long, text string")
    kept = pipeline.drop_unknown_languages(spark, documents.unionByName(unknown, allowMissingColumns=True), sf001)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * documents.count()
    assert kept.columns == documents.columns


def test_without_named_languages_all_stay(spark, sf001):
    assert pipeline.drop_unknown_languages(spark, rows(spark, [GOOD, None, ""]).withColumn("lang", F.lit(None).cast("string")), sf001).count() == 3


def test_poor_and_repeated_texts(spark, sf001):
    docs = rows(spark, [GOOD, "too short", None, "", GOOD, GOOD.replace("plain", "rather long")])
    assert ids(pipeline.drop_poor_texts(spark, docs, sf001)) == [0, 4, 5]
    assert ids(pipeline.drop_near_duplicates(spark, docs, sf001)) == [0, 1, 2, 5]


def test_secrets_are_hidden_and_counted(spark, sf001):
    # A made-up password.
    docs = rows(spark, [GOOD, f'{GOOD} password = "hunter2"', None, ""])
    hidden = {r.doc_id: (r.text, r.n_chars) for r in pipeline.hide_secrets(spark, docs, sf001).collect()}
    assert hidden[0] == (GOOD, len(GOOD)) and hidden[3] == ("", 0) and hidden[2][0] is None
    assert "hunter2" not in hidden[1][0] and hidden[1][1] == len(hidden[1][0])


@pytest.mark.parametrize("texts", [[], [None, "", GOOD]])
def test_stages_take_empty_tables_and_texts(spark, sf001, texts):
    for _, stage in pipeline.STAGES:
        assert stage(spark, rows(spark, texts), sf001).count() >= 0
