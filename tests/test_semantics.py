"""Golden cases on small hand-built rows: trusted rows, marts, search tokens,
reply classification and the join of posts to authors within a reply."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martflow.functions.columns import lowercase_columns, union_by_name
from martflow.functions.dates import hour_start, whole_seconds_between
from martflow.functions.text import has_all_tokens, has_token
from martflow.operators import forecast, language
from martflow.operators import posts as P
from martflow.operators import sales as S
from martflow.operators.graph import connected_components
from martflow.plans import sales as jobs
from martflow.sources.tables import EmptyInputError

RAW_SCHEMA = "ID_MARCA bigint, MARCA string, ID_LINHA bigint, LINHA string, DATA_VENDA timestamp_ntz, QTD_VENDA bigint, OBS string"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


GOLDEN = [
    (1, "A", 1, "X", "2019-01-15 00:00:00", 10),
    (1, "A", 1, "X", "2019-01-15 00:00:00", 10),
    (1, "A", 1, "X", "2019-01-15 18:30:00", 10),
    (1, "A", 1, "X", "2019-01-15 00:00:00", 5),
    (9, "A", 1, "X", "2019-01-15 00:00:00", 10),
    (2, "B", 2, "Y", "2018-12-31 23:59:59", 7),
    (2, "B", 2, "Y", "2019-01-01 00:00:00", -2),
    (2, "B", 1, "X", "2020-02-29 00:00:00", None),
    (None, None, 2, "Y", "2019-01-20 00:00:00", 3),
    (1, "A", 2, "Y", None, 4),
    (1, "a", 1, "X", "2019-01-15 00:00:00", 1),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame([(a, b, c, d, ts(e), f, None) for a, b, c, d, e, f in GOLDEN], RAW_SCHEMA)


def test_trusted_merges_same_day_rows(raw):
    t = S.clean_sales(raw)
    assert t.columns == S.TRUSTED_COLUMNS
    assert t.count() == 9
    assert t.agg(F.sum("qtd_venda")).first()[0] == 38


def test_marts_golden(raw):
    t = S.clean_sales(raw)

    def rows(label):
        return {tuple(r) for r in S.mart(t, label).collect()}

    assert rows("ano_mes") == {(None, None, 4), (2018, 12, 7), (2019, 1, 27), (2020, 2, None)}
    assert rows("marca_linha") == {(None, "Y", 3), ("A", "X", 25), ("A", "Y", 4), ("B", "X", None), ("B", "Y", 5), ("a", "X", 1)}
    assert rows("linha_ano_mes") == {("X", 2019, 1, 26), ("X", 2020, 2, None), ("Y", None, None, 4), ("Y", 2018, 12, 7), ("Y", 2019, 1, 1)}


def test_lowercase_collision_is_an_error(spark):
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "A int, a int"))


def test_union_by_name_aligns_case_and_widens(spark):
    a = spark.createDataFrame([(1, "x")], "ID_MARCA int, MARCA string")
    b = spark.createDataFrame([(2.5, "y", 3)], "id_marca double, marca string, ID_LINHA bigint")
    u = union_by_name([a, b])
    assert u.columns == ["ID_MARCA", "MARCA", "ID_LINHA"]
    assert dict(u.dtypes)["ID_MARCA"] == "double"
    assert sorted(u.collect(), key=lambda r: r[0]) == [(1.0, "x", None), (2.5, "y", 3)]


def test_empty_raw_keeps_trusted(spark, store, raw):
    store.write(raw, jobs.RAW_TABLE)
    assert jobs.build_trusted(store)
    before = store.current_version(jobs.TRUSTED_TABLE)
    store.write(raw.limit(0), jobs.RAW_TABLE)
    assert not jobs.build_trusted(store)
    assert store.current_version(jobs.TRUSTED_TABLE) == before


def test_empty_raw_without_trusted_fails(spark, store, raw):
    store.write(raw.limit(0), jobs.RAW_TABLE)
    with pytest.raises(EmptyInputError):
        jobs.build_trusted(store)


def test_no_matching_file_fails_before_writing(spark, store, data_root):
    sheets, files = jobs._landing(spark, f"{data_root}/sf0.001")
    with pytest.raises(FileNotFoundError):
        jobs.load_raw(store, sheets, files, prefix="nothing/here")
    assert not store.exists(jobs.RAW_TABLE)


def test_restart_after_stop_equals_clean_run(spark, store, data_root):
    sheets, files = jobs._landing(spark, f"{data_root}/sf0.001")
    jobs.refresh_sales(store, sheets, files, run_id="r1", stop_after="trusted")
    assert not store.exists("refined.tb_vendas_ano_mes")
    resumed = {tuple(r) for r in jobs.refresh_sales(store, sheets, files, run_id="r1").collect()}
    again = {tuple(r) for r in jobs.refresh_sales(store, sheets, files, run_id="r1").collect()}
    clean = {tuple(r) for r in jobs.daily_sales_refresh(spark, f"{data_root}/sf0.001").collect()}
    assert resumed == clean == again


@pytest.mark.parametrize(
    "text,term,hit",
    [
        ("Adoro #Belvária!", "belvária", True),
        ("BELVÁRIA? sim", "belvária", True),
        ("belvaria", "belvária", False),
        ("Belvárias", "belvária", False),
        ("Belvária", "belvária", False),  # decomposed accent
        ("acme_x", "acme", False),
        (None, "acme", False),
        ("café", "cafe", False),
    ],
)
def test_token_match(spark, text, term, hit):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(has_token("text", term)).first()[0] is hit


def test_all_terms_any_order(spark):
    df = spark.createDataFrame([("maquiagem da Belvária",)], "text string")
    assert df.select(has_all_tokens("text", ["belvária", "Maquiagem", "belvária"])).first()[0]


def test_latest_breaks_ties_on_numeric_id(spark):
    t = dt.datetime(2024, 1, 5)
    rows = [("999", "1", "acme", "pt", t, t), ("1000", "2", "acme", "pt", t, t), ("5", "3", "acme", "pt", t - dt.timedelta(1), t)]
    df = spark.createDataFrame(rows, "id string, author_id string, text string, lang string, created_at timestamp_ntz, ingested_at timestamp_ntz")
    got = [r.id for r in P.search(df, ["acme"], limit=2).collect()]
    assert sorted(got) == ["1000", "999"]
    got = [r.id for r in P.search(df, ["acme"], limit=1).collect()]
    assert got == ["1000"]
    assert P.search(df, ["acme"], since=dt.datetime(2024, 1, 5), until=dt.datetime(2024, 1, 5)).count() == 0
    assert P.search(df, ["acme"], since=dt.datetime(2024, 1, 5), until=dt.datetime(2024, 1, 6)).count() == 2


# A made-up search reply for the test.
REPLY = {
    "data": [
        {"id": "1003", "author_id": "1", "text": "Acme maquiagem nova"},
        {"id": "1002", "author_id": "2", "text": "adoro ACME!"},
        {"id": "1001", "author_id": "1", "text": "Acme maquiagem nova"},
        {"id": "999", "author_id": "3", "text": "acme perfume"},
    ],
    "includes": {"users": [
        {"id": "1", "name": "User One", "username": "u1", "description": ""},
        {"id": "2", "name": "User Two", "username": "u2", "description": "bio"},
        {"id": "4", "name": "Unused", "username": "u4", "description": ""},
    ]},
    "meta": {"result_count": 4},
}


def _replies(spark, bodies):
    rows = [(i, "m", "q", dt.datetime(2024, 1, 1), st, b) for i, (st, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, mode string, query string, requested_at timestamp_ntz, status int, body string")


def test_unknown_search_mode_writes_nothing(spark, store, data_root):
    from martflow.plans import social

    out = social.search_mode_dispatch(spark, f"{data_root}/sf0.001", mode="nope", store=store)
    assert out.count() == 0
    assert not any(store.exists(t) for t in ("raw.posts_words", "raw.posts_latest_50", "raw.posts_portuguese"))


def test_search_window_ignores_session_time_zone(spark):
    t = dt.datetime(2024, 1, 5, 1, 30)
    rows = [("1", "a", "acme", "pt", t, t)]
    df = spark.createDataFrame(rows, "id string, author_id string, text string, lang string, created_at timestamp_ntz, ingested_at timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Sao_Paulo", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert P.search(df, ["acme"], since=dt.datetime(2024, 1, 5, 1), until=dt.datetime(2024, 1, 5, 2)).count() == 1
            assert P.search(df, ["acme"], since=dt.datetime(2024, 1, 5, 2), until=dt.datetime(2024, 1, 5, 3)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from martflow.cli import find_job, main

    assert find_job("sales_by_year_month").__name__ == "sales_by_year_month"
    out = tmp_path / "out"
    assert main(["search_latest_50", f"{data_root}/sf0.001", "--store", str(tmp_path / "t"), "--until", "2024-07-01",
                 "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).columns == ["author_id", "text", "name"]


REPLY_SCHEMA = "response_id bigint, mode string, query string, requested_at timestamp_ntz, status int, body string"


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "America/New_York"])
def test_times_do_not_move_with_the_session_zone(spark, zone):
    """02:30 does not exist on that day in New York."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.5' a, timestamp_ntz'2024-03-11 05:30:15.5' b").select(
            whole_seconds_between("a", "b").alias("s"), hour_start("a").cast("string").alias("h"), hour_start("a").alias("t"))
        assert row.schema["t"].dataType.simpleString() == "timestamp_ntz"
        assert tuple(row.first())[:2] == (27 * 3600, "2024-03-10 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(200)] + [("x", "y")], "src string, dst string")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len(found) == 203
    assert {c for n, c in found.items() if n[0] == "n"} == {"n000"}
    assert found["y"] == "x"


def test_brand_without_recent_sales_has_a_forecast(spark):
    sales = spark.createDataFrame([("old", 2015, 1, 9), ("new", 2020, 1, 5)], "marca string, ano_venda int, mes_venda int, qtd_venda bigint")
    found = {r.marca: r.forecast_qtd for r in forecast.brand_sales_forecast(sales, 2020 * 12).collect()}
    assert set(found) == {"old", "new"}
    assert found["old"] == 0


def test_untagged_post_without_text_keeps_its_row(spark):
    """Posts are made up for the test."""
    posts = spark.createDataFrame(
        [("1", "a", "bom dia", "pt"), ("2", "a", "good day", "en"), ("3", "a", None, None), ("4", "a", "dia", "und")],
        "id string, author_id string, text string, lang string",
    ).withColumn("created_at", F.lit("2024-01-01").cast("timestamp_ntz")).withColumn("ingested_at", F.col("created_at"))
    found = {r.id: r.predicted_lang for r in language.tag_untagged(posts).collect()}
    assert set(found) == {"3", "4"}
    assert found["3"] is None


def test_names_are_found_as_whole_runs_of_tokens(spark):
    posts = spark.createDataFrame(
        [("1", "a b c d e"), ("2", "a b c x d e"), ("3", "ab c"), ("4", None), ("5", ""), ("6", "b, c! b c")], "id string, text string")
    names = spark.createDataFrame([("b c",), ("a b c d",), ("c",), ("!",), ("d e f",)], "name string")
    found = {tuple(r) for r in P.name_mentions(posts, names).collect()}
    assert found == {("1", "b c"), ("1", "a b c d"), ("1", "c"), ("2", "b c"), ("2", "c"), ("3", "c"), ("6", "b c"), ("6", "c")}
