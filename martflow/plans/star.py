"""Sales for reporting: a daily fact table with numbered brands and lines.

Numbers are given once. A later load numbers only names that have none yet, after all earlier ones, so
reports can keep numbers for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators import sales as S
from martflow.sources import landing as L
from martflow.sources.tables import TableStore, materialize

FACTS = "refined.fato_vendas"
#: Name column -> the table of its numbers.
DIMENSIONS = {"marca": "refined.dim_marca", "linha": "refined.dim_linha"}


def consecutive(rows: DataFrame, *order: str, after: int = 0) -> DataFrame:
    """``rows`` numbered in the column ``no`` from ``after`` + 1 on in the given order, which must tell all rows apart.

    Rows are sorted by ranges; only the number of rows per range meets in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # the upper bits of such an id tell the partition, the lower 33 the place in it
    placed = materialize(placed).withColumn("_part", F.shiftright("_id", 33)).withColumn("_place", F.col("_id").bitwiseAND((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(starts, "_part").withColumn("no", F.col("_start") + F.col("_place") + 1 + after).drop("_id", "_part", "_place", "_start")


def numbered_names(names: DataFrame, known: DataFrame | None) -> DataFrame:
    """(no, name) for ``known`` names and those of ``names`` (name, day; each once): by first day, then code points. Null has number 0."""
    names, last = names.where("name IS NOT NULL"), 0
    if known is None:
        known = names.sparkSession.createDataFrame([(0, None)], "no bigint, name string")
    else:
        names, last = names.join(known, "name", "left_anti"), known.agg(F.max("no")).first()[0]
    return known.unionByName(consecutive(names, "day", "name", after=last).select("no", "name"))


def load_star(store: TableStore, sheets: DataFrame, files: DataFrame, prefix: str = L.SALES_PREFIX) -> None:
    """Replace the fact table by the sales of all landed ``files`` and extend the tables of brands and lines, all at once."""
    days = files.select("file_id", F.to_date("landed_at").alias("day"))
    rows = S.raw_sales(sheets, files, prefix, keep_source=True).join(days, "file_id")
    trusted = S.trusted_from_landing(sheets, files, prefix)
    # summed by names first, so that a hot brand is small before it meets its number
    facts = trusted.groupBy("marca", "linha", "data_venda").agg(F.count("*").alias("n_rows"), F.sum("qtd_venda").alias("qtd_venda"))
    staged = {}
    for column, table in DIMENSIONS.items():
        names = rows.groupBy(F.col(column.upper()).alias("name")).agg(F.min("day").alias("day"))
        known = store.read(table).withColumnsRenamed({f"{column}_no": "no", column: "name"}) if store.exists(table) else None
        numbers = numbered_names(names, known).select(F.col("no").alias(f"{column}_no"), F.col("name").alias(column))
        staged[table] = store.stage(numbers, table)
        given = store.read_staged(table, staged[table]).where(F.col(column).isNotNull())
        facts = facts.join(given, column, "left").withColumn(f"{column}_no", F.coalesce(f"{column}_no", F.lit(0)))
    staged[FACTS] = store.stage(facts.select("marca_no", "linha_no", "data_venda", "n_rows", "qtd_venda"), FACTS)
    store.publish(staged)


def sales_star_schema(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per numbered brand, numbered line and day, stored with the tables of brands and lines."""
    store = store or TableStore(spark)
    load_star(store, L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir))
    return store.read(FACTS)
