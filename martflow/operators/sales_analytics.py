"""Reports over the trusted sales table.

Every report aggregates first (map-side partial sums, one exchange) and only
then applies windows, so a window partition holds one brand's or one line's
*months*, never its sale rows; a hot brand costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import iso_weekday, month_index
from martflow.functions.text import brand_key
from martflow.operators.sales import sales_by

_YM = ["ano_venda", "mes_venda"]


def dated(trusted: DataFrame) -> DataFrame:
    """Trusted rows with a known sale year."""
    return trusted.where(F.col("ano_venda").isNotNull())


def brand_month_over_month(trusted: DataFrame) -> DataFrame:
    """Units per brand and month against the calendar month just before."""
    m = sales_by(dated(trusted), "marca", *_YM).withColumn("_m", month_index("ano_venda", "mes_venda"))
    w = Window.partitionBy("marca").orderBy("_m").rangeBetween(-1, -1)
    prev = F.sum("qtd_venda").over(w)
    return m.select(
        "marca", "ano_venda", "mes_venda", "qtd_venda",
        prev.alias("prev_qtd"),
        (F.col("qtd_venda") - prev).alias("change"),
    )


def brand_running_total(trusted: DataFrame) -> DataFrame:
    """Cumulative units per brand in calendar order."""
    m = sales_by(dated(trusted), "marca", *_YM).withColumn("_m", month_index("ano_venda", "mes_venda"))
    w = Window.partitionBy("marca").orderBy("_m").rangeBetween(Window.unboundedPreceding, 0)
    return m.select("marca", "ano_venda", "mes_venda", "qtd_venda", F.sum("qtd_venda").over(w).alias("running_qtd"))


def line_moving_average_3m(trusted: DataFrame) -> DataFrame:
    """Trailing three-calendar-month average per line; missing months and null sums count as 0."""
    m = sales_by(dated(trusted), "linha", *_YM).withColumn("_m", month_index("ano_venda", "mes_venda"))
    w = Window.partitionBy("linha").orderBy("_m").rangeBetween(-2, 0)
    avg = F.sum(F.coalesce("qtd_venda", F.lit(0))).over(w) / F.lit(3.0)
    return m.select("linha", "ano_venda", "mes_venda", "qtd_venda", avg.cast("double").alias("avg_3m"))


def line_year_over_year(trusted: DataFrame) -> DataFrame:
    """Units per line and year against the year before, with growth."""
    y = sales_by(dated(trusted), "linha", "ano_venda")
    w = Window.partitionBy("linha").orderBy("ano_venda").rangeBetween(-1, -1)
    prev = F.sum("qtd_venda").over(w)
    growth = F.when(prev != 0, (F.col("qtd_venda") - prev) / prev)
    return y.select("linha", "ano_venda", "qtd_venda", prev.alias("prev_qtd"), growth.cast("double").alias("growth"))


def brand_month_share(trusted: DataFrame) -> DataFrame:
    """Each brand's share of a month's units."""
    m = sales_by(dated(trusted), "marca", *_YM)
    month_qtd = F.sum("qtd_venda").over(Window.partitionBy(*_YM))
    return m.select(
        "marca", "ano_venda", "mes_venda", "qtd_venda", month_qtd.alias("month_qtd"),
    ).withColumn(
        "share", F.when(F.col("month_qtd") != 0, F.col("qtd_venda") / F.col("month_qtd")).cast("double")
    )


def top_brands_per_month(trusted: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling brand names of every month, ties kept.

    ``rank() <= n`` lets Spark cut each month to its top rows on the map side
    (a window group limit) before the shuffle.
    """
    m = sales_by(dated(trusted).where(F.col("marca").isNotNull()), "marca", *_YM).where(
        F.col("qtd_venda").isNotNull()
    )
    r = F.rank().over(Window.partitionBy(*_YM).orderBy(F.desc("qtd_venda")))
    return m.withColumn("rank", r).where(F.col("rank") <= n).select(
        "ano_venda", "mes_venda", "marca", "qtd_venda", "rank"
    )


def brand_line_year_pivot(trusted: DataFrame, years: range = range(2019, 2024)) -> DataFrame:
    """Units per brand and line with one column per year (values listed, so
    the pivot is a single aggregation)."""
    yrs = list(years)
    rows = trusted.where(F.col("ano_venda").isin(yrs))
    p = rows.groupBy("marca", "linha").pivot("ano_venda", yrs).agg(F.sum("qtd_venda"))
    return p.select("marca", "linha", *[F.col(str(y)).cast("bigint").alias(f"qtd_{y}") for y in yrs])


def returns_by_brand_month(trusted: DataFrame) -> DataFrame:
    """Units returned (negative quantities) per brand and month."""
    r = trusted.where(F.col("qtd_venda") < 0)
    return r.groupBy("marca", *_YM).agg(
        (-F.sum("qtd_venda")).alias("units_returned"), F.count(F.lit(1)).alias("return_rows")
    )


def brand_daily_sales(trusted: DataFrame) -> DataFrame:
    """Units per brand name and sale day."""
    return sales_by(trusted, "marca", "data_venda")


def sales_weekday_profile(trusted: DataFrame) -> DataFrame:
    """Units per line and ISO weekday (1 Monday .. 7 Sunday) of the sale day."""
    rows = trusted.where(F.col("data_venda").isNotNull()).withColumn(
        "weekday", iso_weekday(F.to_date("data_venda")).cast("int")
    )
    return sales_by(rows, "linha", "weekday")


def sales_by_normalized_brand_month(trusted: DataFrame) -> DataFrame:
    """Units per folded brand key and month.

    Sums per exact name first, so the NFC fold runs once per (name, month)
    instead of once per sale row; sums of sums keep null-when-all-null.
    """
    per_name = sales_by(trusted, "marca", *_YM)
    keyed = per_name.withColumn("brand_key", brand_key("marca"))
    return keyed.groupBy("brand_key", *_YM).agg(F.sum("qtd_venda").alias("qtd_venda"))


def distinct_brands_per_line_month(trusted: DataFrame) -> DataFrame:
    """Distinct brand names and distinct folded brand keys per line and month."""
    names = dated(trusted).select("linha", *_YM, "marca").distinct()
    keyed = names.withColumn("brand_key", brand_key("marca"))
    return keyed.groupBy("linha", *_YM).agg(
        F.count("marca").alias("n_brands"), F.countDistinct("brand_key").alias("n_brand_keys")
    )


def sales_cube_brand_line_year(trusted: DataFrame) -> DataFrame:
    """Cube over (marca, linha, ano_venda); grouping_id bits 4/2/1 mark rolled-up columns."""
    return trusted.cube("marca", "linha", "ano_venda").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("qtd_venda").alias("qtd_venda")
    ).select("grouping_id", "marca", "linha", "ano_venda", "qtd_venda")


def sales_rollup_brand_line_month(trusted: DataFrame) -> DataFrame:
    """Subtotals at four levels: (marca, linha, month), (marca, linha), marca, total."""
    keys = ["marca", "linha", "ano_venda", "mes_venda"]
    g = trusted.groupingSets(
        [keys, ["marca", "linha"], ["marca"], []], *keys
    ).agg(F.grouping_id().alias("_gid"), F.sum("qtd_venda").alias("qtd_venda"))
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 7, 2).otherwise(3)
    )
    return g.select(level.cast("int").alias("level"), *keys, "qtd_venda")


def duplicate_sales_report(trusted_rows_df: DataFrame) -> DataFrame:
    """Trusted rows formed from more than one raw row, with how many.

    Takes the rows *before* de-duplication; grouping on every column treats
    nulls as equal.
    """
    cols = trusted_rows_df.columns
    return (
        trusted_rows_df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def same_day_merge_loss(raw: DataFrame, trusted: DataFrame) -> DataFrame:
    """Units per month removed by de-duplication.

    Both sides are stacked and summed in one aggregation (no join).
    """
    r = raw.select(
        F.year("DATA_VENDA").alias("ano_venda"), F.month("DATA_VENDA").alias("mes_venda"),
        F.col("QTD_VENDA").alias("_raw"), F.lit(None).cast("bigint").alias("_trusted"), F.lit(True).alias("_is_raw"),
    )
    t = trusted.select(
        "ano_venda", "mes_venda", F.lit(None).cast("bigint").alias("_raw"), F.col("qtd_venda").alias("_trusted"),
        F.lit(False).alias("_is_raw"),
    )
    g = r.unionByName(t).groupBy(*_YM).agg(
        F.sum("_raw").alias("raw_qtd"), F.sum("_trusted").alias("trusted_qtd"), F.max("_is_raw").alias("_has_raw")
    )
    return g.where("_has_raw").select(
        *_YM, "raw_qtd", "trusted_qtd",
        (F.coalesce("raw_qtd", F.lit(0)) - F.coalesce("trusted_qtd", F.lit(0))).alias("lost_qtd"),
    )


def sales_anomaly_flags(trusted: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Brand months whose units are more than ``threshold`` population standard
    deviations from the brand's mean month."""
    m = sales_by(dated(trusted).where(F.col("mes_venda").isNotNull()), "marca", *_YM).where(
        F.col("qtd_venda").isNotNull()
    )
    w = Window.partitionBy("marca")
    mean = F.avg("qtd_venda").over(w)
    sd = F.stddev_pop("qtd_venda").over(w)
    z = F.when(sd != 0, (F.col("qtd_venda") - mean) / sd)
    return m.select("marca", *_YM, "qtd_venda", z.cast("double").alias("z")).withColumn(
        "flagged", F.coalesce(F.abs("z") > threshold, F.lit(False))
    )
