"""Withdrawn workbooks, erased users, numbered names and checks of stored marts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martflow.operators import posts as P
from martflow.operators import reply_people
from martflow.operators import sales as S
from martflow.plans import removal, sales, social, star
from martflow.sources import landing as L
from martflow.sources.tables import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tables_equal_ones_built_without_withdrawn_files(spark, store, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    sheets, files = L.sheet_rows(spark, d), L.workbook_files(spark, d)
    gone = F.col("path").contains(" - Copia") | (F.col("file_id") % 3 == 0)
    sales.refresh_sales(store, sheets, files)
    assert removal.remove_workbooks(store, sheets, files, gone).count() > 0
    other = TableStore(spark, str(tmp_path / "other"))
    sales.refresh_sales(other, sheets, files.where(~gone))
    tables = [sales.RAW_TABLE, sales.TRUSTED_TABLE, *[t for t, _ in S.MARTS.values()]]
    for table in tables:
        assert rows(store.read(table)) == rows(other.read(table)), table
    number = store.published()[0]
    assert removal.remove_workbooks(store, sheets, files, gone).count() == 0
    assert store.published()[0] == number  # nothing was written
    sales.refresh_sales(store, sheets, files)  # a later run doesn't bring them back
    assert rows(store.read(sales.RAW_TABLE)) == rows(other.read(sales.RAW_TABLE))
    with pytest.raises(ValueError):
        removal.remove_workbooks(store, sheets, files, F.lit(True))


def test_erased_users_leave_no_trace(spark, store, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    first = removal.user_data_erasure(spark, d, store=store)
    ids = [r["user_id"] for r in first.collect()]
    assert first.agg(F.sum("n_posts"), F.sum("n_reply_posts")).first()[0] > 0
    again = removal.user_data_erasure(spark, d, store=store, ids=first.select("user_id"))
    assert rows(again) == sorted([(i, 0, 0, 0, 0) for i in ids], key=repr)
    assert store.read(social.ALL_RESULTS).where(F.col("author_id").isin(ids)).isEmpty()
    for table in (removal.POSTS, removal.USERS, removal.REPLIES, social.ALL_RESULTS):
        assert len(store._names(store.table_path(table))) == 1


def test_replies_keep_all_other_values(spark):
    # made-up replies
    body = '{"data":[{"author_id":"7"},{"author_id":"8","n":null,"t":"é"}],"includes":{"users":[{"id":"7"}],"more":[1]},"meta":null}'
    bodies = [body, '{"meta": {"result_count": 0}}', '{"data":[{"id', "[1]", None, '{"data":null,"includes":null}', '{"data":[{"author_id":7}]}']
    replies = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")
    people = reply_people.listed_people(replies).where("user_id = '7'")
    found = dict(map(tuple, reply_people.without_people(replies, people).collect()))
    assert found == {
        0: '{"data":[{"author_id":"8","n":null,"t":"é"}],"includes":{"more":[1],"users":[]},"meta":null}',
        1: bodies[1], 2: None, 3: None, 4: None, 5: bodies[5], 6: '{"data":[]}',
    }


def test_matching_posts_are_found_once_for_all_steps_of_a_search(spark, data_root):
    d = f"{data_root}/sf0.001"
    found = P.search_modes(L.social_posts(spark, d), social.load_modes(spark, d), datetime(2024, 7, 1))
    assert "parquet" not in found._jdf.queryExecution().optimizedPlan().toString()  # the landed posts aren't read again


def test_each_reply_body_is_parsed_once(spark, data_root):
    replies = L.search_responses(spark, f"{data_root}/sf0.001")
    people = spark.createDataFrame([], "response_id bigint, user_id string")
    for read in (reply_people.listed_people(replies), reply_people.without_people(replies, people)):
        assert read._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_numbers_are_the_same_loaded_daily_or_at_once(spark, store, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    sheets, files = L.sheet_rows(spark, d), L.workbook_files(spark, d)
    daily, numbers = TableStore(spark, str(tmp_path / "daily")), set()
    for until in ("2020-06-01", "2022-01-01", "2100-01-01"):
        star.load_star(daily, sheets, files.where(F.col("landed_at") < until))
        now = set(map(tuple, daily.read("refined.dim_marca").collect()))
        assert numbers < now
        numbers = now
    star.load_star(store, sheets, files)
    for table in (star.FACTS, *star.DIMENSIONS.values()):
        assert rows(store.read(table)) == rows(daily.read(table))


def test_a_wrong_stored_mart_fails_the_check(spark, store, data_root):
    d = f"{data_root}/sf0.001"
    assert all(r["passed"] for r in sales.mart_consistency_check(spark, d, store=store).collect())
    table, _ = S.MARTS["marca_ano_mes"]
    store.write(store.read(table).where("ano_venda <> 2020"), table)
    with pytest.raises(AssertionError, match="rollup_marca_ano_mes"):
        sales.mart_consistency_check(spark, d, store=store)
