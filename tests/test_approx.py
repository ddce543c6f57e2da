"""Approximate jobs stay within their stated error of the exact answer."""

import bisect

from pyspark.sql import functions as F

from martflow.plans import sales, social
from martflow.sources import landing as L


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    est = {r.day: r.n_authors_est for r in social.approx_distinct_authors_by_day(spark, data_dir).collect()}
    exact = {
        r.day: r.n
        for r in L.social_posts(spark, data_dir)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.countDistinct("author_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.linha: r for r in sales.approx_quantity_quantiles_by_line(spark, data_dir).collect()}
    trusted = sales.trusted_sales(spark, data_dir).where(F.col("qtd_venda").isNotNull())
    values = {}
    for r in trusted.select("linha", "qtd_venda").collect():
        values.setdefault(r.linha, []).append(r.qtd_venda)
    assert set(got) == set(values)
    for linha, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[linha], field)
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert hi > lo, f"{v} is not a value of line {linha}"
            # ranks 1-based: the value occupies ranks lo+1 .. hi
            target = p * n
            dist = 0 if lo + 1 <= target <= hi else min(abs(lo + 1 - target), abs(hi - target))
            assert dist <= 0.01 * n + 1
