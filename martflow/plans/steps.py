"""Single steps of the sales and search pipelines, each runnable as a job over
the landed tables: reading and writing stored tables, renaming, projecting,
filtering, date parts, stacking workbooks by column name, and the post
filters the searches are made of."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.columns import lowercase_columns as lower_names
from martflow.operators import posts as P
from martflow.operators import responses as R
from martflow.operators import sales as S
from martflow.plans.social import run_time
from martflow.sources import landing as L
from martflow.sources.tables import TableStore


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.raw_sales(L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir))


def _trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_sales(_raw(spark, data_dir))


# -- stored tables -------------------------------------------------------------
def scan_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store raw sales as raw.tb_vendas, then read the table back by name."""
    store = store or TableStore(spark)
    store.write(_raw(spark, data_dir), "raw.tb_vendas", string_columns=["MARCA"])
    return store.read("raw.tb_vendas")


def sink_overwrite(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the trusted rows twice to one table: the second write replaces the first."""
    store = store or TableStore(spark)
    t = _trusted(spark, data_dir)
    store.write(t, "trusted.tb_vendas")
    store.write(t, "trusted.tb_vendas")
    return store.read("trusted.tb_vendas").select(*S.TRUSTED_COLUMNS)


def sink_typed_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load raw sales pinning ID_MARCA to text and keeping the other types."""
    store = store or TableStore(spark)
    store.write(_raw(spark, data_dir), "raw.tb_vendas_typed", string_columns=["ID_MARCA", "MARCA"])
    return store.read("raw.tb_vendas_typed")


def sink_if_nonempty(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write trusted rows, then an empty result: the empty write is skipped and
    the stored rows remain."""
    store = store or TableStore(spark)
    t = _trusted(spark, data_dir)
    store.write(t, "trusted.tb_vendas", skip_empty=True)
    store.write(t.limit(0), "trusted.tb_vendas", skip_empty=True)
    return store.read("trusted.tb_vendas").select(*S.TRUSTED_COLUMNS)


def count_is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the raw sales and whether it is zero (nulls count)."""
    return _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "is_empty", F.col("n_rows") == 0
    )


# -- column steps ----------------------------------------------------------------
def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales with every column name lower-cased, values untouched."""
    return lower_names(_raw(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouping keys and measure of the brand/line mart, per trusted row."""
    return _trusted(spark, data_dir).select("marca", "linha", "qtd_venda")


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed users of ok replies with their id renamed to author_id."""
    users = R.flatten_users(R.parse_replies(L.search_responses(spark, data_dir)))
    return users.withColumnsRenamed({"id": "author_id"}).select("response_id", "author_id", "name")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned posts of ok replies without their post id."""
    posts = R.flatten_posts(R.parse_replies(L.search_responses(spark, data_dir)))
    return posts.drop("id")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw sale date with its month (1 to 12)."""
    return _raw(spark, data_dir).select("DATA_VENDA", F.month("DATA_VENDA").alias("mes_venda"))


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw sale date with its calendar year."""
    return _raw(spark, data_dir).select("DATA_VENDA", F.year("DATA_VENDA").alias("ano_venda"))


def date_format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw sale date with its 'yyyy-MM-dd' day text, time of day dropped."""
    return _raw(spark, data_dir).select("DATA_VENDA", F.date_format("DATA_VENDA", "yyyy-MM-dd").alias("dia_venda"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted rows: rows equal in every column kept once."""
    return _trusted(spark, data_dir).select(*S.TRUSTED_COLUMNS)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the first sheets of the matched workbooks by column name.

    Each workbook contributes only the columns its header names, matched
    ignoring case; columns its header lacks are null. Instead of one frame
    and one scan per header layout, the sheet rows are scanned once and each
    row keeps the cells its file's header names (the file list, one row per
    workbook, joins as a semi join and broadcasts when small). The result
    equals the raw sales rows; :func:`martflow.functions.columns.union_by_name`
    stacks separately read frames the same way.
    """
    files = L.match_prefix(L.workbook_files(spark, data_dir)).select(
        "file_id", F.transform("header", lambda h: F.upper(F.trim(h))).alias("_header")
    )
    rows = L.sheet_rows(spark, data_dir).where(F.col("sheet_index") == 0).join(files, "file_id")
    cells = [
        F.when(F.array_contains("_header", c), F.col(c)).cast(S.RAW_TYPES[c]).alias(c) for c in L.SALES_CELLS
    ]
    return rows.select(*cells)


# -- search steps ------------------------------------------------------------------
def scan_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies parsed into nested records, one row per response_id."""
    return R.parse_replies(L.search_responses(spark, data_dir)).select(
        "response_id", "mode", "requested_at", "status", "label", "n_posts", "result_count"
    )


def filter_language(spark: SparkSession, data_dir: str, lang: str = "pt") -> DataFrame:
    """Distinct posts tagged with one language."""
    posts = L.social_posts(spark, data_dir)
    return P.distinct_posts_where(posts, F.col("lang") == lang)


def filter_recent(spark: SparkSession, data_dir: str, until: datetime | None = None, days: int = 7) -> DataFrame:
    """Distinct posts created in the ``days`` before ``until``."""
    posts = L.social_posts(spark, data_dir)
    return P.distinct_posts_where(posts, P.created_between(*P.lookback(run_time(posts, until), days)))


def latest_n(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most recent distinct posts (ties: larger numeric id first)."""
    posts = P.distinct_posts(L.social_posts(spark, data_dir))
    return posts.orderBy(F.desc("created_at"), P.numeric_id().desc_nulls_last(), F.desc("id")).limit(n)


def join_post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct post with its author's latest display name (left join)."""
    posts = P.distinct_posts(L.social_posts(spark, data_dir), ["id", "author_id", "text"])
    return P.author_names(posts, L.social_users(spark, data_dir)).select("id", "author_id", "text", "name")
