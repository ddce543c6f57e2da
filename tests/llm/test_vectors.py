"""Vector operators against plain versions over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import hard_negatives, vector_codes
from martflow.llm.queries import compressed_vectors
from martflow.llm.vectors import as_integers, finite

SCHEMA = "vec_id long, label int, vector array<float>, rank int"


def rows_of(seed, n, width, labels=4, copies=0):
    """Random vectors, the first ``copies`` of them equal."""
    r = np.random.default_rng(seed)
    vectors = r.normal(size=(n, width)) / math.sqrt(width)
    vectors[:copies] = vectors[0]
    return [(i, int(r.integers(labels)), v.tolist(), None) for i, v in enumerate(vectors.astype(np.float32))]


def all_pairs(rows, scale, every):
    rows = [(i, label, np.floor(scale * np.array(v, float)).astype(int)) for i, label, v, _ in rows if label is not None]
    found = []
    for a, label, v in (r for r in rows if r[0] % every == 0):
        scored = sorted((-int(v @ w), i, other == label) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            hard = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("n, width, copies", [(900, 64, 300), (300, 5, 0), (300, 70, 20), (2, 3, 0), (1, 3, 0)])
def test_hard_negatives_match_all_pairs(spark, n, width, copies):
    rows = [*rows_of(n, n, width, copies=copies), (n, None, [1.0] * width, 1)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 256, 20)


def test_intervals_hold_every_product():
    r = np.random.default_rng(3)
    a, b = r.normal(size=(40, 100)) * 300, r.normal(size=(500, 100)) * 50
    b[:40] = a / 3
    turn = hard_negatives.rotation(100)
    lower, upper = hard_negatives.intervals(hard_negatives.Codes.of(a, turn, 8), hard_negatives.Codes.of(b, turn, 4))
    assert (lower <= a @ b.T).all() and (a @ b.T <= upper).all()
    assert (upper - lower).mean() < 0.7 * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)).mean()


def test_hard_negatives_of_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def plain_codebooks(vectors, parts=4, rounds=4):
    width = vectors.shape[1] // parts
    books = [vectors[:256, p * width : (p + 1) * width] for p in range(parts)]
    for last in [False] * rounds + [True]:
        codes, errors = [], 0
        for p in range(parts):
            own = vectors[:, p * width : (p + 1) * width]
            apart = ((own[:, None] - books[p][None]) ** 2).sum(axis=2)
            at = apart.argmin(axis=1)
            codes.append(at)
            errors = errors + apart.min(axis=1)
            if not last:
                books[p] = np.array([own[at == e].sum(axis=0) // (at == e).sum() if (at == e).any() else books[p][e] for e in range(len(books[p]))])
    return books, np.array(codes).T, errors


@pytest.mark.parametrize("n, width, copies", [(1500, 16, 500), (40, 8, 10), (1, 4, 0)])
def test_codes_match_plain_rounds(spark, n, width, copies):
    rows = rows_of(n, n, width, copies=copies)
    table = spark.createDataFrame(rows, SCHEMA)
    books, codes, errors = plain_codebooks(np.floor(1024 * np.array([r[2] for r in rows], float)).astype(int))
    got = vector_codes.learn_codebooks(table)
    assert (got == np.array(books)).all()
    coded = vector_codes.compress(table, got).orderBy("vec_id").collect()
    assert [r.compressed.code for r in coded] == [bytes(c.tolist()).hex() for c in codes]
    assert [r.compressed.error for r in coded] == errors.tolist()
    back = vector_codes.decompress([r.compressed.code for r in coded], got)
    assert ((back - np.floor(1024 * np.array([r[2] for r in rows], float))) ** 2).sum() == errors.sum()


def test_nearest_entry_takes_the_lower_of_equals():
    parts = np.array([[0, 0], [0, 5], [2, 2]])
    assert vector_codes.nearest(parts, np.array([[1, 1], [1, 1], [0, 5]]))[0].tolist() == [0, 2, 0]


def test_codes_of_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(table, vector_codes.learn_codebooks(table)).count() == 0


def test_only_finite_vectors_are_used(spark):
    odd = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0], [], [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "i int, v array<double>")
    kept = table.where(finite(F.col("v"))).orderBy("i").toArrow()
    assert kept["i"].to_pylist() == [4, 5]
    assert as_integers(kept["v"], 2, 3.5).tolist() == [[0, 0], [3, 0]]


def test_errors_add_up_by_label(spark, tmp_path):
    rows = [(i, None if label == 1 else label, v) for i, label, v, _ in rows_of(5, 400, 8, labels=3)]
    spark.createDataFrame([*rows, (400, 2, None)], "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in compressed_vectors(spark, str(tmp_path)).collect()}
    assert len(got) == 400 and len({r.codebooks_sha256 for r in got.values()}) == 1
    for label in (None, 0, 2):
        own = [got[i] for i, other, _ in rows if other == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}
