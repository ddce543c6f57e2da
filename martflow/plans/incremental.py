"""Incremental merge of newly landed workbooks into a trusted table.

Instead of rebuilding trusted rows from every workbook, a run reads only the
files landed after the stored watermark, derives their trusted rows, and
appends those not already in the table (all columns compared, nulls equal).
The table is partitioned by (ano_venda, mes_venda), and only the months that the
new rows touch are read.

Added rows and the new watermark are published together, so a run that is cut
off leaves both as they were and is simply repeated.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import ntz_literal
from martflow.operators import sales as S
from martflow.sources import landing as L
from martflow.sources.tables import TableStore, materialize

log = logging.getLogger(__name__)

TABLE = "trusted.tb_vendas_incremental"
WATERMARK = "trusted.tb_vendas_incremental_watermark"
PARTITIONS = ["ano_venda", "mes_venda"]
TRUSTED_SCHEMA = (
    "id_marca bigint, marca string, id_linha bigint, linha string, qtd_venda bigint, obs string, "
    "data_venda string, ano_venda int, mes_venda int"
)


def read_watermark(store: TableStore) -> datetime | None:
    if not store.exists(WATERMARK):
        return None
    row = store.read(WATERMARK).first()
    return row["landed_at"] if row else None


def upsert_trusted(store: TableStore, sheets: DataFrame, files: DataFrame, prefix: str = L.SALES_PREFIX,
                   until: datetime | None = None) -> int:
    """Merge files landed after the stored watermark (and up to ``until`` if
    given). Returns how many files were read."""
    spark = files.sparkSession
    mark = read_watermark(store)
    new_files = L.match_prefix(files, prefix)
    if mark is not None:
        new_files = new_files.where(F.col("landed_at") > ntz_literal(mark))
    if until is not None:
        new_files = new_files.where(F.col("landed_at") <= ntz_literal(until))
    new_files = new_files.select("file_id", "landed_at")
    newest = new_files.agg(F.max("landed_at").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if not newest["n"]:
        log.info("no workbook landed after %s", mark)
        return 0
    rows = materialize(S.clean_sales(S.raw_sales(sheets, new_files, prefix)).select(*S.TRUSTED_COLUMNS))
    if store.exists(TABLE):
        rows = missing_from(rows, touched_months(store, rows))
    wm = spark.createDataFrame([(newest["m"],)], "landed_at timestamp_ntz")
    store.publish({TABLE: store.stage(rows, TABLE, replace_by=PARTITIONS), WATERMARK: store.stage(wm, WATERMARK)}, extend=True)
    return int(newest["n"])


def touched_months(store: TableStore, rows: DataFrame) -> DataFrame:
    """Stored rows of the months that occur in ``rows``; other partitions are pruned from the scan."""
    months = [tuple(r) for r in rows.select(*PARTITIONS).distinct().collect()]  # one row per month
    wanted = [F.col("ano_venda").eqNullSafe(F.lit(y)) & F.col("mes_venda").eqNullSafe(F.lit(m)) for y, m in months]
    stored = store.read(TABLE, TRUSTED_SCHEMA).select(*S.TRUSTED_COLUMNS)
    return stored.where(reduce(Column.__or__, wanted, F.lit(False)))


def missing_from(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows without an equal one in ``stored``, nulls being equal."""
    same = [rows[c].eqNullSafe(stored[c]) for c in S.TRUSTED_COLUMNS]
    return rows.join(stored, reduce(Column.__and__, same), "left_anti")
