"""Sales tables: raw rows from worksheets, the trusted table, and the four marts.

Raw rows are the first-sheet cells of every workbook under the landing
prefix, all kept. The trusted table lower-cases column names, splits the sale
date into year, month and day text, and keeps rows equal in every column
once. Note that time of day is dropped *before* de-duplication, so two equal
sales on one day merge; this is the published behaviour of the trusted table
and the marts are built on it.

The marts group by names, not ids, and sum ``qtd_venda`` (nulls ignored, an
all-null group sums to null, null keys form a group).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.columns import align_columns, lowercase_columns, require_columns
from martflow.sources.landing import SALES_CELLS, SALES_PREFIX, raw_sheet_rows
from martflow.sources.workbooks import decode_workbooks, infer_columns

#: Cell types of the raw sales table; ``MARCA`` is always stored as text.
RAW_TYPES = {
    "ID_MARCA": T.LongType(),
    "MARCA": T.StringType(),
    "ID_LINHA": T.LongType(),
    "LINHA": T.StringType(),
    "DATA_VENDA": T.TimestampNTZType(),
    "QTD_VENDA": T.LongType(),
    "OBS": T.StringType(),
}

#: Columns the trusted step needs (after lower-casing).
TRUSTED_REQUIRED = ["id_marca", "marca", "linha", "data_venda", "qtd_venda"]

#: Column order of the trusted table.
TRUSTED_COLUMNS = [
    "id_marca", "marca", "id_linha", "linha", "qtd_venda", "obs", "mes_venda", "ano_venda", "data_venda",
]

#: The four refined marts: label -> (stored table, grouping keys).
MARTS = {
    "ano_mes": ("refined.tb_vendas_ano_mes", ["ano_venda", "mes_venda"]),
    "marca_linha": ("refined.tb_vendas_marca_linha", ["marca", "linha"]),
    "marca_ano_mes": ("refined.tb_vendas_marca_ano_mes", ["marca", "ano_venda", "mes_venda"]),
    "linha_ano_mes": ("refined.tb_vendas_linha_ano_mes", ["linha", "ano_venda", "mes_venda"]),
}

MART_KEY_TYPES = {"marca": "string", "linha": "string", "ano_venda": "int", "mes_venda": "int"}


def raw_sales(sheets: DataFrame, files: DataFrame, prefix: str = SALES_PREFIX, keep_source: bool = False) -> DataFrame:
    """Raw sales rows: first-sheet cells of the files under ``prefix``.

    Cells are aligned by name ignoring case into the seven standard columns;
    a column missing from a file is null. ``keep_source`` also keeps file_id
    and row_num.
    """
    rows = raw_sheet_rows(sheets, files, prefix)
    columns = (["file_id", "row_num"] if keep_source else []) + SALES_CELLS
    return align_columns(rows, columns, RAW_TYPES)


def workbook_schema(columns: dict[str, str]) -> T.StructType:
    """Schema of the raw table for inferred columns (name to type): the standard ones first, then all others by name.

    Sale dates stored as plain numbers are day numbers, so such a column holds times."""
    kinds = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
             "string": T.StringType()}
    fields = []
    for name in [*SALES_CELLS, *sorted(set(columns) - set(SALES_CELLS))]:
        found = columns.get(name)
        numbers = name == "DATA_VENDA" and found in ("bigint", "double")
        fields.append(T.StructField(name, RAW_TYPES[name] if found is None or numbers else kinds[found]))
    return T.StructType(fields)


def raw_from_workbooks(objects: DataFrame, key: str, columns: DataFrame | None = None) -> DataFrame:
    """Raw sales rows decoded from workbooks (``key``, ``content``), with every column that they hold and a type that
    holds all of its values. ``columns`` is the result of ``infer_columns``, if there is one; it has a row per column."""
    columns = infer_columns(objects, key) if columns is None else columns
    found = {r["column_name"]: r["type"] for r in columns.collect()}
    return decode_workbooks(objects, workbook_schema(found), key).drop(key, "row_num")


def trusted_rows(raw: DataFrame) -> DataFrame:
    """Lower-cased names and the sale date split, before de-duplication.

    Unknown columns pass through. A text date is read with ``try_cast`` so a
    bad date becomes null instead of failing the job.
    """
    df = lowercase_columns(raw)
    require_columns(df, TRUSTED_REQUIRED)
    d = F.col("data_venda")
    if isinstance(df.schema["data_venda"].dataType, T.StringType):
        d = d.try_cast(T.TimestampNTZType())
    passthrough = [F.col(f"`{c}`") for c in df.columns if c != "data_venda"]
    return df.select(
        *passthrough,
        F.month(d).alias("mes_venda"),
        F.year(d).alias("ano_venda"),
        F.date_format(d, "yyyy-MM-dd").alias("data_venda"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """The trusted table: :func:`trusted_rows`, then each distinct row once.

    ``distinct`` is a hash aggregate with a map-side partial step, so copies
    of a row (from copied workbooks, say) collapse before the shuffle.
    """
    return trusted_rows(raw).distinct()


def trusted_from_landing(sheets: DataFrame, files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Trusted rows straight from the landed tables."""
    return clean_sales(raw_sales(sheets, files, prefix))


def sales_by(trusted: DataFrame, *keys: str) -> DataFrame:
    """Sum of ``qtd_venda`` per group of ``keys`` (one exchange: partial and
    final hash aggregation). Quantities stored as text count where they are numbers."""
    units = F.col("qtd_venda")
    if isinstance(trusted.schema["qtd_venda"].dataType, T.StringType):
        units = units.try_cast("double")
    return trusted.groupBy(*keys).agg(F.sum(units).alias("qtd_venda"))


def mart(trusted: DataFrame, label: str) -> DataFrame:
    """One of the four marts by label (see :data:`MARTS`)."""
    return sales_by(trusted, *MARTS[label][1])


def stack_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack marts with a ``mart`` label; a mart's unused keys are null."""
    frames = []
    fractions = any(isinstance(df.schema["qtd_venda"].dataType, T.DoubleType) for df in marts.values())
    for label, df in marts.items():
        cols = [F.lit(label).alias("mart")]
        for key, typ in MART_KEY_TYPES.items():
            cols.append((F.col(key) if key in df.columns else F.lit(None)).cast(typ).alias(key))
        cols.append(F.col("qtd_venda").cast("double" if fractions else "bigint"))
        frames.append(df.select(*cols))
    return reduce(DataFrame.unionByName, frames)


def store_number(path: str) -> Column:
    """Number of the store that a workbook's file name tells: the digits after ``loja ``, or else those between
    the first two underscores; null where there are none."""
    name = F.substring_index(path, "/", -1)
    digits = F.when(name.contains("loja "), F.regexp_extract(name, "loja ([0-9]+)", 1)).otherwise(F.regexp_extract(name, "^[^_]*_([0-9]+)_", 1))
    return digits.try_cast("bigint")


def store_months(sheets: DataFrame, files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Units per store and month. Equal rows of one store and day count once, so copied workbooks add nothing; those of
    different stores all count."""
    stores = files.select("file_id", store_number("path").alias("store"))
    raw = raw_sales(sheets, files, prefix, keep_source=True).drop("row_num").join(stores, "file_id").drop("file_id")
    return sales_by(clean_sales(raw), "store", "ano_venda", "mes_venda")


def month_restatements(sheets: DataFrame, files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """History of each sales month's total: one row per day on which workbooks added trusted rows to it.

    A trusted row counts on the earliest landing day of the files that hold it; copies collapse before the shuffle, and
    the running totals go over a month's days, not its rows.
    """
    landed = files.select("file_id", F.to_date("landed_at").alias("landed_day"))
    raw = raw_sales(sheets, files, prefix, keep_source=True).drop("row_num").join(landed, "file_id").drop("file_id")
    rows = trusted_rows(raw.withColumnRenamed("landed_day", "_landed_day"))
    first = rows.groupBy(*[c for c in rows.columns if c != "_landed_day"]).agg(F.min("_landed_day").alias("landed_day"))
    days = first.groupBy("ano_venda", "mes_venda", "landed_day").agg(F.count("*").alias("added_rows"), F.sum("qtd_venda").alias("added_qtd"))
    month = Window.partitionBy("ano_venda", "mes_venda").orderBy("landed_day")
    return days.select("ano_venda", "mes_venda", "landed_day", F.row_number().over(month).alias("revision"), "added_rows", "added_qtd",
                       F.sum("added_qtd").over(month.rowsBetween(Window.unboundedPreceding, 0)).alias("total_qtd"))
