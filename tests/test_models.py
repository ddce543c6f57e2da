"""Jobs without SQL: checked against brute force, numpy, or held-out accuracy."""

import itertools

import numpy as np
import regex
from pyspark.sql import functions as F

from martflow.operators import forecast as FC
from martflow.operators import graph as G
from martflow.operators import language as LG
from martflow.sources import landing as L

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+")


def _brute_pairs(rows, min_tokens=5):
    sets = {}
    for pid, text in rows:
        if text is None:
            continue
        toks = set(TOKEN.findall(text.lower()))
        if len(toks) >= min_tokens:
            sets[pid] = toks
    out = {}
    for a, b in itertools.combinations(sorted(sets, key=int), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        out[(a, b)] = j
    return out


def test_components_small_graph(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    comps = {r.node: r.component for r in G.connected_components(edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_forecast_matches_numpy(spark, data_root):
    sheets, files = L.sheet_rows(spark, f"{data_root}/sf0.001"), L.workbook_files(spark, f"{data_root}/sf0.001")
    from martflow.operators import sales as S

    trusted = S.trusted_from_landing(sheets, files)
    last = 2023 * 12 + 11
    got = {r.marca: r.forecast_qtd for r in FC.brand_sales_forecast(trusted, last, 12).collect()}
    sums = FC.monthly_units(trusted, last, 12).collect()
    series = {r.marca: {} for r in trusted.select("marca").distinct().collect()}  # every brand, sold lately or not
    for r in sums:
        series.setdefault(r.marca, {})[r.m] = r.q
    assert set(got) == set(series)
    xs = np.arange(last - 11, last + 1)
    for marca, months in series.items():
        ys = np.array([float(months.get(m) or 0) for m in xs])
        slope, intercept = np.polyfit(xs, ys, 1)
        want = max(0.0, intercept + slope * (last + 1))
        assert abs(got[marca] - want) < 1e-6 * max(1.0, abs(want))


def test_language_model_held_out_accuracy(spark, data_root):
    rows = LG.labelled_posts(L.social_posts(spark, f"{data_root}/sf0.01")).where(F.col("lang").isin(LG.TRAIN_LANGS))
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = LG.train(train)
    pred = LG.predict(model, test)
    acc = pred.where(F.col("lang") == F.col("predicted_lang")).count() / pred.count()
    assert acc > 0.9
