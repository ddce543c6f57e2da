"""Landed inputs: the object listing, typed worksheet cells, search replies,
captured posts and user profiles, each stored as one Parquet table under a
data folder.

Every reader returns a lazy DataFrame, so column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Name prefix of the objects the sales load picks up (a plain string prefix,
#: so nested folders such as ``files/Base_old/`` match too).
SALES_PREFIX = "files/Base"

#: Cell columns of a sales worksheet, in their standard order.
SALES_CELLS = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA", "OBS"]


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed object: file_id, path, size_bytes, landed_at, sheet_names, header."""
    return read_landed(spark, data_dir, "workbook_files")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data row of a worksheet, with typed cells."""
    return read_landed(spark, data_dir, "sheet_sales")


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed reply of the post search service (body is JSON text)."""
    return read_landed(spark, data_dir, "search_responses")


def social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured posts; a post captured twice appears twice."""
    return read_landed(spark, data_dir, "social_posts")


def social_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile snapshots of post authors."""
    return read_landed(spark, data_dir, "social_users")


def search_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured searches: mode, terms, lang, max_results, recent_days, target_table."""
    return read_landed(spark, data_dir, "search_modes")


def match_prefix(files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Objects whose path starts with ``prefix`` (case-sensitive, any depth)."""
    return files.where(F.col("path").startswith(prefix))


def list_files(files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """List the objects under a name prefix; no match is an error.

    The emptiness test is a bounded ``LIMIT 1`` scan, not a count.
    """
    matched = match_prefix(files, prefix).select("file_id", "path", "size_bytes", "landed_at")
    if matched.isEmpty():
        raise FileNotFoundError(f"no landed file matches the prefix {prefix!r}")
    return matched


def first_sheet_rows(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Cells of the first worksheet (sheet_index 0) of the given files.

    The file list is joined with a left semi join: adaptive execution turns it
    into a broadcast join when the listing is small at run time and keeps a
    shuffle join otherwise, so nothing is broadcast without a measured size.
    """
    first = sheets.where(F.col("sheet_index") == 0)
    return first.join(files.select("file_id"), "file_id", "left_semi")


def raw_sheet_rows(sheets: DataFrame, files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """First-sheet rows of the files under ``prefix``, keeping file_id and row_num."""
    return first_sheet_rows(sheets, match_prefix(files, prefix))
