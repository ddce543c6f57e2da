"""Data-quality jobs over the landed workbooks and raw sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.columns import align_columns
from martflow.operators import sales as S
from martflow.operators import sales_quality as Q
from martflow.sources import landing as L
from martflow.sources.tables import TableStore


def _raw(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    return S.raw_sales(L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir), keep_source=keep_source)


def scan_files_prefix(spark: SparkSession, data_dir: str, prefix: str = L.SALES_PREFIX) -> DataFrame:
    """Landed files whose path starts with ``prefix``; no match is an error."""
    return L.list_files(L.workbook_files(spark, data_dir), prefix)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-sheet rows of every landed workbook (no name filter), with its path."""
    files = L.workbook_files(spark, data_dir)
    rows = L.sheet_rows(spark, data_dir).where(F.col("sheet_index") == 0)
    joined = rows.join(files.select("file_id", "path"), "file_id")
    return align_columns(joined, ["path"] + L.SALES_CELLS, S.RAW_TYPES)


def file_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per folder, extension and whether the sales load picks them up."""
    return Q.file_inventory(L.workbook_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each matched workbook's header differs from the standard columns."""
    return Q.schema_drift(L.match_prefix(L.workbook_files(spark, data_dir)))


def sales_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and suspicious cells per matched workbook."""
    return Q.sales_quality_by_file(_raw(spark, data_dir, keep_source=True))


def sales_row_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         start: str = "2019-01-01", end: str = "2024-01-01") -> DataFrame:
    """Split raw rows into quarantined rows (with a reason) and the clean table;
    both are stored, and the quarantined rows are returned."""
    store = store or TableStore(spark)
    tagged = Q.with_quarantine_reason(_raw(spark, data_dir, keep_source=True), start, end)
    store.write(tagged.where(F.col("reason").isNotNull()), "quarantine.tb_vendas", string_columns=["MARCA"])
    store.write(
        tagged.where(F.col("reason").isNull()).drop("reason"), "clean.tb_vendas", string_columns=["MARCA"]
    )
    return store.read("quarantine.tb_vendas")


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each matched workbook's newest sale and its landing."""
    files = L.workbook_files(spark, data_dir)
    return Q.late_file_arrivals(_raw(spark, data_dir, keep_source=True), L.match_prefix(files))


def copied_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of matched workbooks whose first sheets hold the same rows."""
    return Q.copied_workbooks(_raw(spark, data_dir, keep_source=True), L.workbook_files(spark, data_dir))


def summary_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary-sheet totals per line against the detail sheet's sums."""
    return Q.summary_sheet_reconciliation(L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir))


def brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each folded brand name in the raw rows."""
    return Q.brand_name_variants(_raw(spark, data_dir))


def brand_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand ids with several names and names under several ids."""
    return Q.brand_id_conflicts(_raw(spark, data_dir))


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand keys holding at least 1% of raw rows."""
    return Q.approx_top_brands(_raw(spark, data_dir))
