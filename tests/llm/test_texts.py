"""Quality, language, toxicity, licences and secrets on small texts, and on held-out labels."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletwatch.llm import language, queries
from walletwatch.llm.language import fit_languages, identify_languages
from walletwatch.llm.license_texts import TEMPLATES
from walletwatch.llm.licenses import CUES, find_licenses, match_templates
from walletwatch.llm.quality import BASE_RULES, Measures, judge_documents
from walletwatch.llm.secret_examples import examples
from walletwatch.llm.secrets import dictionary, example_texts, fit_filter, judge, mask_secrets, scan_secrets
from walletwatch.llm.toxicity import fit_toxicity, score_toxicity, segments

GOOD = "A plain sentence with more than ten different words stands here.\nAnd another line follows it."


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], "doc_id long, text string, kept string, score string")


def test_measures_by_hand():
    m = Measures("a b c d e x a b c d e\na b\n\t\na b\n#é* Z")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (17, 19, 2, 1, 10)


def test_quality_verdicts(spark):
    texts = [GOOD, None, "", "too short", "the same words again and " * 40, GOOD.upper(), "a### b$$$ " * 3 + GOOD, GOOD]
    frame = documents(spark, texts)
    got = {r.doc_id: (r.kept, r.rejected_by) for r in judge_documents(frame).collect()}
    assert {n for n, (kept, _) in got.items() if kept} == {0, 7}
    assert got[1] == got[3] == (False, "too_short")
    assert {r.doc_id for r in judge_documents(frame, BASE_RULES).where("kept").collect()} == {0, 5, 6, 7}
    assert judge_documents(frame.limit(0)).count() == 0


def test_languages_held_out(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_are_learned_from_all_texts(spark, sf001, monkeypatch):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null").select("text", "lang")
    few = fit_languages(texts, texts_per_language=10)
    whole = fit_languages(texts)
    assert np.allclose(few.centres, whole.centres) and few.least == pytest.approx(whole.least)
    monkeypatch.setattr(language, "PASSES", 1)  # measures the first machines and keeps them
    start = fit_languages(texts, texts_per_language=10)

    def loss(model):
        machines = [*model.families, *(machine for inside in model.languages.values() for machine in inside)]
        return language._objective(texts, [machine[:2] for machine in machines], np.array([[*m.weights, m.intercept] for m in machines]))[0]

    assert (loss(few) < loss(start)).all()


def test_language_edge_cases(spark):
    rows = [("en", "the thing with the water"), ("de", "und das ist nicht schön"), ("fr", "les eaux sont très bleues"), ("es", "las niñas están allí"), (None, "?"), ("en", None)]
    model = fit_languages(spark.createDataFrame(rows * 8, "lang string, text string"))
    frame = documents(spark, [None, "", "12 !?", "the water", "a" * 300_000])
    assert [r.lang for r in identify_languages(frame, model).orderBy("doc_id").collect()][:4] == ["und", "und", "und", "en"]
    none = fit_languages(spark.createDataFrame([(None, "x")], "lang string, text string"))
    assert {r.lang for r in identify_languages(frame, none).collect()} == {"und"}


def test_segments_equal_brute_force():
    hits = [(0, 2.0), (3, 1.0), (4, -4.0), (5, 3.0), (90, 1.0)]
    assert [(round(s, 2), a, b) for s, a, b in segments(hits)] == [(2.9, 0, 3), (3.0, 5, 5), (1.0, 90, 90)]
    assert segments([]) == []


def test_toxicity_held_out(spark, sf001):
    # Made-up texts: one invented insult marks the toxic ones.
    rows = [(n, f"{GOOD} word{'abcdefghij'[n % 10]} {'you grobnik ' * (n % 3 == 0)} {n}", int(n % 3 == 0)) for n in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic").where("doc_id < 200"))
    got = score_toxicity(frame, model).join(frame.select("doc_id", "toxic"), "doc_id").where("doc_id >= 200").collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in got)
    passage = next(r for r in got if r.toxic).passages[0]
    text = rows[next(r.doc_id for r in got if r.toxic)][1].lower()
    assert "grobnik" in text[passage.start : passage.end]
    odd = score_toxicity(documents(spark, [None, "", "x" * 200_000]), model).collect()
    assert all(0 <= r.score < 0.7 and r.passages == [] for r in odd)
    none = fit_toxicity(frame.drop("toxic"), frame.select("doc_id", "toxic").limit(0))
    assert score_toxicity(frame, none).where("score between 0 and 1").count() == 300


def test_licenses_and_inheritance(spark):
    rows = [
        (1, "a/LICENSE", "Copyright someone\nReleased under the MIT License."),
        (2, "a/b/c/x.py", "print(1)"),
        (3, "a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (4, "a/y.py", "# Licensed under CC BY-NC 4.0.\nx = 1"),
        (5, "z/y.py", "a licence is a thing one may read about at length here"),
        (6, None, None),
        (7, "a/b2/y.py", ""),
        (7, "a/b2/y.py", ""),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, license string")
    got = sorted((r.doc_id, r.license, r.found_in) for r in find_licenses(frame).collect())
    assert got == [(1, "MIT", "file"), (2, "Apache-2.0", "a/b"), (3, "Apache-2.0", "file"), (4, "CC-BY-NC-4.0", "file"), (5, None, None), (6, None, None), (7, "MIT", "a"), (7, "MIT", "a")]
    assert find_licenses(frame.limit(0)).count() == 0


def own_licenses(spark, texts):
    """The licence found in each file of its own folder, by path."""
    frame = spark.createDataFrame([(n, f"{n}/{path}", text) for n, (path, text) in enumerate(texts)], "doc_id long, path string, text string")
    return [(r.license, r.found_in) for r in find_licenses(frame).orderBy("doc_id").collect()]


def test_whole_licenses_and_headers(spark):
    assert all(re.search(CUES, text) for texts in TEMPLATES.values() for text in texts)
    long_line = "This tool reads tables of any size and writes them again. " * 20
    whole = {name: next(text for text in texts if len(text) > 600) for name, texts in TEMPLATES.items() if name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC")}
    texts = [("LICENSE", f"Copyright (c) 2020 Some Author\n\n{text}") for text in whole.values()]
    texts += [("x.c", "/*\n * " + text.replace("\n", "\n * ") + "\n */\n\nint main() {}") for text in whole.values()]
    texts += [
        ("x.js", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
         " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n\nlet x = 1;\n" * 2),
        ("README", f"{long_line}It is released under the MIT License. {long_line}"),
        ("README", f"{long_line}It is licensed under the Apache\nLicense, Version 2.0. {long_line}"),
        ("COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nEveryone is permitted to copy and distribute verbatim copies of this license document."),
        ("README", f"{long_line}The licence of a driver is checked by the police, as anyone knows. {long_line}"),
    ]
    found = [*whole, *whole, "MPL-2.0", "MIT", "Apache-2.0", "GPL-3.0"]
    assert own_licenses(spark, texts) == [*((name, "file") for name in found), (None, None)]


def plain_cosine(one, other, texts):
    """The cosine of two texts' TF-IDF weights, worked out without Spark."""
    split = [re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()) for text in texts]
    spread = {term: sum(term in words for words in split) for words in split for term in words}
    a, b = ({t: split[n].count(t) * (1 + math.log((len(texts) - N_TEMPLATES + 1) / spread[t])) for t in split[n]} for n in (one, other))
    return sum(w * b.get(t, 0) for t, w in a.items()) / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))


N_TEMPLATES = sum(map(len, TEMPLATES.values()))


def test_closest_template_equals_plain_version(spark):
    passages = ["Released under MIT", "licensed under the GNU license, version 3 or 2", "Apache License 2.0", "the public domain"]
    known = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [*passages, *(text for _, text in known)]
    got = {r.digest: (r.license, r.cosine) for r in match_templates(spark.createDataFrame([(p,) for p in passages], "passage string")).collect()}
    for n, passage in enumerate(passages):
        best = max((plain_cosine(n, len(passages) + m, texts), name) for m, (name, _) in enumerate(known))
        found = got[hashlib.md5(passage.encode()).hexdigest()]
        assert found[0] == best[1] and found[1] == pytest.approx(best[0])


@pytest.fixture(scope="module")
def leaky(spark):
    # Made-up credentials in the usual forms, beside harmless numbers.
    texts = [f'{GOOD} token = "{n:032x}{n * 7919 + 10**7:08x}" and so on' for n in range(40)]
    texts += [f"{GOOD} number {4418452524842581 + n} ends" for n in range(40)]
    return documents(spark, [*texts, None, "", GOOD, texts[0]])


def test_secrets_found_and_masked(spark, leaky):
    found = scan_secrets(leaky)
    assert {r.key for r in found.where("score >= 0.5").collect()} == {*range(40), 83}
    masked = {r.doc_id: r.text for r in mask_secrets(leaky).collect()}
    assert len(masked) == 84 and {n for n, t in masked.items() if t and "[secret]" in t} == {*range(40), 83}
    assert masked[80] is None and masked[81] == "" and masked[82] == GOOD
    assert mask_secrets(leaky.limit(0)).count() == 0


def test_examples_need_no_python_on_executors(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert [tuple(row) for row in example_texts(spark).collect()] == examples()


def test_filter_without_labels_keeps_all(leaky):
    found = scan_secrets(leaky, fit_filter(scan_secrets(leaky).withColumn("label", F.lit(1.0)).drop("score")))
    assert found.where("score < 1").count() == 0


def test_short_and_plain_secrets(spark):
    # Made-up credentials.
    values = ["hunter2", "P@ssw0rd!2024", "correcthorsebattery", "Zx81kQ9w"]
    texts = ['password = "hunter2"', "password: P@ssw0rd!2024", 'db_password="correcthorsebattery"', 'api_key = "Zx81kQ9w"', "password = None", "the token: a word of the text"]
    frame = documents(spark, [f"{GOOD}\n{text}\n{GOOD}" for text in texts])
    assert {r.value for r in scan_secrets(frame).where("score >= 0.5").collect()} == set(values)
    masked = [r.text for r in mask_secrets(frame).orderBy("doc_id").collect()]
    assert all("[secret]" in text and value not in text for text, value in zip(masked, values))
    assert masked[4:] == [r.text for r in frame.orderBy("doc_id").collect()][4:]


def test_copied_key_makes_no_words(spark):
    # A made-up key that many texts share, and one word in copies of one text.
    texts = [f"{GOOD} token = ghp_abcdefgh1ijklmnop2qrstuvwx3yzabcdefg and {n}" for n in range(80)] + ["grobnik"] * 80
    words = {r.word for r in dictionary(documents(spark, texts)).collect()}
    assert "sentence" in words and not words & {"ghp", "abcdefgh", "ijklmnop", "qrstuvwx", "yzabcdefg", "grobnik"}


def test_texts_without_secrets_stay(spark):
    texts = [f"{GOOD} See https://www.site.com/2024/05/some-article-title for more.", f"{GOOD} From 2024-05-01/2024-06-01 on.", GOOD]
    assert [r.text for r in mask_secrets(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_rare_secrets_are_learned(spark, leaky):
    found = scan_secrets(leaky).drop("score")
    secrets = found.where("before like '%token%'").withColumn("label", F.lit(1.0)).limit(3)
    numbers = found.where("before not like '%token%'").withColumn("label", F.lit(0.0)).crossJoin(spark.range(500).select())
    model = fit_filter(secrets.unionByName(numbers), max_labelled=200)
    assert judge(found, model).where("before like '%token%' and score < 0.5").count() == 0


def test_every_place_of_a_secret(spark):
    # A made-up credential, first in prose and then assigned.
    value = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"
    text = f'é {value} is the commit of {GOOD} token = "{value}"'
    found = scan_secrets(documents(spark, [text])).orderBy("start").collect()
    assert [text[r.start - 1 : r.start - 1 + len(value)] for r in found] == [value] * 2
    assert found[0].score == found[1].score >= 0.5
