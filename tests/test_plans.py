"""Physical plans: pruned scans, pushed filters, one exchange per aggregation,
top-k without a global sort, and Python only where it is needed."""

import re
from datetime import datetime

from martflow.operators import posts as P
from martflow.operators import sales as S
from martflow.plans import sales, social
from martflow.sources import landing as L


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_over_stored_trusted_has_one_exchange(spark, store, data_root):
    sheets, files = sales._landing(spark, f"{data_root}/sf0.001")
    sales.load_raw(store, sheets, files)
    sales.build_trusted(store)
    p = plan(S.mart(store.read(sales.TRUSTED_TABLE), "marca_linha"))
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in p
    assert re.search(r"ReadSchema: struct<marca:string,linha:string,qtd_venda:bigint>", p)


def test_trusted_scan_pushes_sheet_filter(spark, data_root):
    p = plan(sales.trusted_sales(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(sheet_index), EqualTo(sheet_index,0)" in p
    assert "StartsWith(path" in p


def test_latest_50_is_a_top_k_not_a_sort(spark, data_root):
    df = social.run_mode(L.social_posts(spark, f"{data_root}/sf0.001"), L.social_users(spark, f"{data_root}/sf0.001"),
                         social.LATEST_50_MODE, datetime(2024, 7, 1))
    p = plan(df)
    assert "TakeOrderedAndProject(limit=50" in p
    assert "GreaterThanOrEqual(created_at" in p  # the time window reaches the scan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    p = plan(social.latest_n_per_lang(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(sales.top_brands_per_month(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_python_only_in_the_brand_fold(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert "ArrowEvalPython" in plan(sales.sales_by_normalized_brand_month(spark, d))
    for df in (sales.brand_month_over_month(spark, d), social.token_frequency_by_lang(spark, d),
               social.mode_hits_by_day(spark, d)):
        assert "Python" not in plan(df)


def test_word_counts_hold_no_row_per_word_and_post(spark):
    posts = spark.sql("SELECT * FROM VALUES ('1', 'a b A', 'pt'), ('2', 'a', 'pt'), ('3', NULL, 'pt') AS t(id, text, lang)")
    df = P.token_frequency_by_lang(posts.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS ingested_at"))
    assert {tuple(r) for r in df.collect()} == {("pt", "a", 3, 2), ("pt", "b", 1, 1)}
    assert "token#" in plan(df) and not re.search(r"keys=\[[^]]*token#\d+, id#", plan(df))


def test_word_runs_of_posts_are_built_once(spark):
    posts = spark.sql("SELECT * FROM VALUES ('1', 'so a b c d'), ('2', 'a b'), ('3', 'b a') AS t(id, text)")
    df = P.name_mentions(posts, spark.sql("SELECT * FROM VALUES ('a b'), ('a b c d'), ('a b c e'), ('d') AS t(name)"))
    assert sorted(map(tuple, df.collect())) == [("1", "a b"), ("1", "a b c d"), ("1", "d"), ("2", "a b")]
    assert "Generate explode" not in plan(df)  # only the matches are read again
