"""Jobs over the landed .xlsx objects themselves: decoded cells, inferred columns and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators import sales as S
from martflow.plans.sales import RAW_TABLE, refresh_sales, trusted_sales
from martflow.sources import landing as L
from martflow.sources.tables import TableStore, materialize
from martflow.sources.workbook_writer import write_workbooks
from martflow.sources.workbooks import decode_workbooks, infer_columns, list_objects, read_workbooks

#: The report workbooks, one per product line.
LINE_REPORTS = "reports.vendas_linha"


def matched_workbooks(spark: SparkSession, data_dir: str, prefix: str = L.SALES_PREFIX) -> DataFrame:
    """``path`` and ``content`` of the landed workbooks whose path starts with ``prefix``; no match is an error."""
    files = L.match_prefix(L.workbook_files(spark, data_dir), prefix).select("file_id", "path")
    matched = L.read_landed(spark, data_dir, "workbook_bytes").join(files, "file_id").select("path", "content")
    if matched.select("path").isEmpty():
        raise FileNotFoundError(f"no landed workbook matches the prefix {prefix!r}")
    return matched


def workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows of the first sheet of every landed workbook, cell by cell."""
    schema = T.StructType([T.StructField(c, S.RAW_TYPES[c]) for c in L.SALES_CELLS])
    return decode_workbooks(L.read_landed(spark, data_dir, "workbook_bytes"), schema)


def workbook_schema_inference(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Columns of the matched workbooks with the type that holds all their values; the raw table is stored with every one."""
    store = store or TableStore(spark)
    workbooks = matched_workbooks(spark, data_dir)
    columns = materialize(infer_columns(workbooks, "path"))
    store.write(S.raw_from_workbooks(workbooks, "path", columns), RAW_TABLE)
    return columns


def workbook_sales_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The daily sales run from the landed workbooks; all tables change together, or none if a workbook can't be read."""
    return refresh_sales(store or TableStore(spark), None, None, workbooks=matched_workbooks(spark, data_dir))


def workbook_folder_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None, prefix: str = L.SALES_PREFIX) -> DataFrame:
    """The daily sales run from a folder of .xlsx files: those under ``data_dir`` whose relative path starts with ``prefix``."""
    workbooks = list_objects(spark, data_dir, prefix).select("path", "content")
    return refresh_sales(store or TableStore(spark), None, None, workbooks=workbooks)


def line_year_report(trusted: DataFrame) -> DataFrame:
    """Units per line, year and brand, with a column for each month and one for the year. Rows without a date are left out."""
    months = [F.sum(F.when(F.col("mes_venda") == m, F.col("qtd_venda"))).alias(f"qtd_{m:02d}") for m in range(1, 13)]
    return trusted.where("ano_venda IS NOT NULL").groupBy("linha", "ano_venda", "marca").agg(*months, F.sum("qtd_venda").alias("qtd_ano"))


def line_report_workbooks(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write one .xlsx workbook per product line, with a sheet per year and brands by month; returns the rows read back from the files.

    The new workbooks replace those of the last run all at once, so none is left of a line that is gone.
    """
    store = store or TableStore(spark)
    report = line_year_report(trusted_sales(spark, data_dir)).withColumn("ano_venda", F.col("ano_venda").cast("bigint"))
    folder, staged = store.stage_files(LINE_REPORTS)
    written = write_workbooks(report, "linha", "ano_venda", folder)
    store.publish({LINE_REPORTS: staged})
    store.retire(LINE_REPORTS)
    if not written:
        return report.limit(0)
    return read_workbooks(spark, folder, "", report.schema, sheet=None).drop("path", "row_num").withColumn("ano_venda", F.col("ano_venda").cast("int"))
