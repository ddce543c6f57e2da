"""Selection of the highest keys and of target texts, against plain sorting."""

import random

import pytest
from pyspark.sql import functions as F

from martflow.llm import importance
from martflow.llm.queries import quality_sample


@pytest.mark.parametrize("k", [0, 1, 7, 150, 299, 300])
def test_highest_keys_with_many_ties(spark, k):
    r = random.Random(k)
    rows = [(i, r.choice([0.25, 0.25, 1e-13 * r.random(), r.gauss(0, 40)])) for i in range(300)]
    keyed = spark.createDataFrame(rows, "id long, key double").withColumn("step", F.floor(F.col("key") * importance.STEPS))
    got = {x.id for x in importance.highest(keyed, k, few=2).collect() if x.kept}
    assert got == {i for i, _ in sorted(rows, key=lambda x: (-x[1], x[0]))[:k]}


def test_targets_are_bounded(spark):
    ids = spark.range(5000).union(spark.range(5000)).withColumnRenamed("id", "doc_id")
    assert importance.choose_targets(ids).count() == 5000
    assert 700 < importance.choose_targets(ids, most=1000).count() <= 1000


def test_sample_prefers_texts_like_those_labelled_good(spark, tmp_path):
    r = random.Random(1)
    texts = [(i, " ".join(r.choices([f"{'abc'[i % 3]}{n}" for n in range(50)], k=60))) for i in range(600)]
    spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300)] + [(1, None), (None, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality_sample(spark, str(tmp_path)).collect()
    assert len(rows) == 602 and sum(x.kept for x in rows) == int(602 * 0.8)
    bad = [x.kept for x in rows if x.doc_id >= 300 and x.doc_id < 600 and x.doc_id % 3 == 0]
    good = [x.kept for x in rows if x.doc_id >= 300 and x.doc_id < 600 and x.doc_id % 3 > 0]
    assert sum(bad) / len(bad) < 0.5 and sum(good) / len(good) > 0.95
