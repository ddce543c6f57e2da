"""Taking data back out of stored tables: wrongly landed workbooks, and people who ask to be forgotten.

Each removal changes all tables that it touches at once, and repeating it changes nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import posts as P
from martflow.operators import reply_people
from martflow.operators import sales as S
from martflow.plans import sales, social
from martflow.sources import landing as L
from martflow.sources.tables import TableStore, materialize

log = logging.getLogger(__name__)

POSTS, USERS, REPLIES = "social.posts", "social.users", "social.replies"
MONTH = ["ano_venda", "mes_venda"]


def remove_workbooks(store: TableStore, sheets: DataFrame, files: DataFrame, withdrawn: Column,
                     prefix: str = L.SALES_PREFIX) -> DataFrame:
    """Withdraw the landed ``files`` for which ``withdrawn`` holds from all stored sales tables.

    Afterwards the tables equal ones built without these files, and later refreshes leave the files out as well. Returns each month
    that lost trusted rows, how many, and its units before and after. Files withdrawn earlier are passed over; if no row would be left at all, nothing changes and an error is raised.
    """
    spark = files.sparkSession
    left = sales.without_withdrawn(store, L.match_prefix(files, prefix))
    leaving = materialize(left.where(withdrawn).select("file_id"))
    if leaving.isEmpty():
        return spark.createDataFrame([], "ano_venda int, mes_venda int, removed_rows bigint, old_qtd bigint, new_qtd bigint")
    staying = left.join(leaving, "file_id", "left_anti")
    if S.raw_sales(sheets, staying, prefix).isEmpty():
        raise ValueError("no sales rows would be left without these workbooks")

    old, old_months = store.read(sales.TRUSTED_TABLE).select(*S.TRUSTED_COLUMNS), store.read(S.MARTS["ano_mes"][0])
    listed = leaving.unionByName(store.read(sales.WITHDRAWN)) if store.exists(sales.WITHDRAWN) else leaving
    sales.refresh_sales(store, sheets, staying, prefix, also={sales.WITHDRAWN: store.stage(listed, sales.WITHDRAWN)})
    new, new_months = store.read(sales.TRUSTED_TABLE).select(*S.TRUSTED_COLUMNS), store.read(S.MARTS["ano_mes"][0])

    # only rows of the withdrawn files can be lost, so the large tables meet these alone
    theirs = materialize(S.clean_sales(S.raw_sales(sheets, files.join(leaving, "file_id", "left_semi"), prefix)).select(*S.TRUSTED_COLUMNS))
    lost = old.intersect(theirs).subtract(new.intersect(theirs)).groupBy(*MONTH).agg(F.count("*").alias("removed_rows"))
    for months, name in ((old_months, "old_qtd"), (new_months, "new_qtd")):
        of = months.select(*[F.col(c).alias(f"_{c}") for c in MONTH], F.col("qtd_venda").alias(name))
        lost = lost.join(of, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MONTH]), "left").drop(*[f"_{c}" for c in MONTH])
    return lost.select(*MONTH, "removed_rows", "old_qtd", "new_qtd")


def withdrawn_workbooks_removal(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Take the files of the old folder and copied workbooks back out of the stored sales tables."""
    store = store or TableStore(spark)
    sheets, files = L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir)
    if not store.exists(S.MARTS["ano_mes"][0]):
        sales.refresh_sales(store, sheets, files)
    path = F.col("path")
    return remove_workbooks(store, sheets, files, path.startswith("files/Base_old/") | path.contains(" - Copia"))


def erase_users(store: TableStore, ids: DataFrame, found_posts: list[str]) -> DataFrame:
    """Erase the users ``ids`` (user_id) from stored posts, profiles and replies, and from the tables ``found_posts`` of searches.

    Returns how many rows and reply elements of each user were removed. Replaced versions that ``store`` wrote are deleted;
    a warning names tables of which other runs left versions, since only their owner may delete those. Posts of others that
    mention an erased user stay.
    """
    ids = materialize(ids.select(F.col("user_id").cast("string")).where("user_id IS NOT NULL").distinct())
    posts, users, replies = (store.read(t) for t in (POSTS, USERS, REPLIES))
    in_replies = materialize(reply_people.listed_people(replies).join(ids, "user_id", "left_semi"))

    counts = [
        users.groupBy(F.col("id").alias("user_id")).agg(F.count("*").alias("n_profiles")),
        posts.groupBy(F.col("author_id").alias("user_id")).agg(F.count("*").alias("n_posts")),
        in_replies.groupBy("user_id").agg(F.sum("posts").alias("n_reply_posts"), F.sum("users").alias("n_reply_users")),
    ]
    receipt = reduce(lambda df, more: df.join(more, "user_id", "left"), counts, ids)
    receipt = materialize(receipt.na.fill(0).select("user_id", "n_profiles", "n_posts", "n_reply_posts", "n_reply_users"))

    kept = {USERS: users.join(ids, users["id"] == ids["user_id"], "left_anti"), REPLIES: reply_people.without_people(replies, in_replies)}
    for table in [POSTS, *dict.fromkeys(found_posts)]:
        rows = store.read(table)
        kept[table] = rows.join(ids, rows["author_id"] == ids["user_id"], "left_anti")
    store.publish({table: store.stage(rows, table) for table, rows in kept.items()})
    for table in kept:
        versions = store.retire(table)
        if versions > 1:
            log.warning("%s has %d versions of other runs, which may still hold erased users", table, versions - 1)
    return receipt


def user_data_erasure(spark: SparkSession, data_dir: str, store: TableStore | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Erase users from everything stored about posts: ``ids``, or those whose current profile has no description."""
    store = store or TableStore(spark)
    for table, landed in ((POSTS, L.social_posts), (USERS, L.social_users), (REPLIES, L.search_responses)):
        if not store.exists(table):
            store.write(landed(spark, data_dir), table)
    targets = [social.ALL_RESULTS, *[m["target_table"] for m in social.load_modes(spark, data_dir)]]
    if not store.exists(social.ALL_RESULTS):
        social.search_all_modes(spark, data_dir, store=store)
    if ids is None:
        ids = P.latest_profiles(store.read(USERS)).where("description IS NULL").select(F.col("id").alias("user_id"))
    return erase_users(store, ids, [t for t in targets if store.exists(t)])
