"""Next-month unit forecast per brand from its monthly sales.

For each brand the last ``window`` calendar months up to the latest real
sales month are taken, months without sales counting as 0. A least-squares
line through (month, units) is fitted with Spark's ``regr_slope`` and
``regr_intercept`` aggregates and extended one month; negative forecasts
are floored at 0. The months are generated per brand with ``sequence`` and
``explode``, so no brand-by-calendar cross join is needed.

The latest real sales month is the latest month of a sale dated no later
than its workbook's landing (dates in the future are typing errors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import month_index


def latest_real_month(raw_with_landing: DataFrame) -> int:
    """Month index of the newest sale not dated after its file landed."""
    r = raw_with_landing.where(F.col("DATA_VENDA") <= F.col("landed_at")).agg(
        F.max(month_index(F.year("DATA_VENDA"), F.month("DATA_VENDA"))).alias("m")
    ).first()
    return int(r["m"])


def monthly_units(trusted: DataFrame, last_month: int, window: int) -> DataFrame:
    m = month_index("ano_venda", "mes_venda")
    return (
        trusted.where(F.col("ano_venda").isNotNull() & (m > last_month - window) & (m <= last_month))
        .groupBy("marca", m.alias("m"))
        .agg(F.sum("qtd_venda").alias("q"))
    )


def brand_sales_forecast(trusted: DataFrame, last_month: int, window: int = 12) -> DataFrame:
    """(marca, ano_venda, mes_venda, forecast_qtd, last_qtd, mean_qtd, n_months) for month ``last_month + 1``."""
    sums = monthly_units(trusted, last_month, window)
    brands = trusted.select("marca").distinct()  # also those without a recent sale
    # x is the month relative to the last one (-window+1 .. 0): small values keep the fit well conditioned
    calendar = brands.select("marca", F.explode(F.sequence(F.lit(1 - window), F.lit(0))).alias("x"))
    s = sums.select(F.col("marca").alias("_marca"), (F.col("m") - last_month).alias("_x"), "q")
    series = calendar.join(
        s, calendar["marca"].eqNullSafe(s["_marca"]) & (calendar["x"] == s["_x"]), "left"
    ).select("marca", "x", F.coalesce(F.col("q"), F.lit(0)).cast("double").alias("q"))
    fit = series.groupBy("marca").agg(
        F.regr_slope("q", "x").alias("slope"),
        F.regr_intercept("q", "x").alias("intercept"),
        F.avg("q").alias("mean_qtd"),
        F.max(F.when(F.col("x") == 0, F.col("q"))).alias("last_qtd"),
        F.count(F.when(F.col("q") != 0, 1)).alias("n_months"),
    )
    nxt = last_month + 1
    line = F.coalesce(F.col("intercept") + F.col("slope"), F.col("mean_qtd"))
    return fit.select(
        "marca",
        F.lit(nxt // 12).cast("int").alias("ano_venda"),
        F.lit(nxt % 12 + 1).cast("int").alias("mes_venda"),
        F.greatest(line, F.lit(0.0)).alias("forecast_qtd"),
        "last_qtd", "mean_qtd", F.col("n_months").cast("int").alias("n_months"),
    )
