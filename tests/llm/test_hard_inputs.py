"""Texts and tables that once broke an operator. All secrets and numbers are made up for these tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martflow.llm import mixing, personal_data, quality_rules, secret_scan, similarity_join, toxicity


def within(seconds, work):
    began = time.time()
    result = work()
    assert time.time() - began < seconds
    return result


def test_constants_that_refer_to_themselves():
    lines = ['k = "zX9-qL2_vB7!mN4"', *["k = k + k"] * 2000, "client_secret = k"]
    spans = within(5, lambda: secret_scan.find_in_text("\n".join(lines)))
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("literal", 5, 20)]
    chain = ['s0 = "zX9-qL2_vB7!mN4"', *[f's{i} = s{i - 1} + "{i}"' for i in range(1, 5000)], "db_password = s4999"]
    assert any(s["start"] == 6 for s in within(5, lambda: secret_scan.find_in_text("\n".join(chain))))


def test_many_assignments_and_plain_spans():
    text = "\n".join(f'token_{i} = "aB3-{i}-xY7_{i * 7}q!"\ntoken = abcdefgh{i}' for i in range(12_000))
    assert len(text) > 400_000
    assert len(within(10, lambda: secret_scan.find_in_text(text))) >= 24_000


@pytest.mark.parametrize("number", ["{}", "4111 1111 1111 1111", "+1 555 010 {:05d}", "user{}@mail.org"])
def test_many_numbers_in_one_text(spark, number):
    text = "; ".join(number.format(i) for i in range(20_000 if number != "{}" else 100_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = within(40, lambda: personal_data.mark_personal_data(docs).select("personal").first()[0])
    assert len(spans) == (0 if number == "{}" else 20_000)
    assert all(text[s.start - 2 : s.start] in ("; ", "") and text[s.end : s.end + 1] in (";", "") for s in spans[:50] + spans[-50:])


def test_masks_meet_and_overlap(spark):
    docs = spark.createDataFrame([("a@b.co c@d.co, 1.2.3.4x",), ("+4111111111111111 é",), ("x" * 50,)], "text string")
    got = [r.text for r in personal_data.redact(docs).collect()]
    assert got[0] == "[email] [email], [ip]x" and got[1] in ("+[card] é", "[phone] é") and got[2] == "x" * 50


def test_toxicity_without_labelled_words(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    for labels in ([], [(2, 1)], [(None, 1), (1, None)]):
        model = toxicity.fit_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.toxicity for r in toxicity.score_toxicity(docs, model).collect()] == [0.0, 0.0]
    for label in (0, 1):
        scores = toxicity.score_toxicity(docs, toxicity.fit_on(docs, spark.createDataFrame([(1, label)], "doc_id long, toxic int"))).collect()
        assert all(0 <= r.toxicity <= 1 for r in scores)


CLASHING = ["_id", "_text", "_y", "_of", "_given", "_mix", "_copy", "_other", "_stratum", "_cutoffs", "_toxicity", "_personal", "id", "label"]


def test_columns_with_clashing_names(spark, tmp_path):
    r = random.Random(2)
    rows = [(i, " ".join(r.choices("one two three four five six seven eight nine ten".split(), k=40)), "en", "a", 9, *["x"] * len(CLASHING)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    assert toxicity.score_toxicity(docs, toxicity.fit_on(docs, labels)).count() == 30
    assert mixing.mix(docs).columns == docs.columns
    assert similarity_join.drop_near_duplicates(docs).columns == docs.columns
    assert personal_data.redact(docs).columns == docs.columns
    measured = docs.withColumn("measures", quality_rules.measure(F.col("text")))
    assert quality_rules.judge(measured, quality_rules.learn_cutoffs(measured, labels)).columns == [*measured.columns, "rejected_by"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("doc_id < 0").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "no such words")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == docs.columns
