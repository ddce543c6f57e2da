"""Data-quality reports on the landed workbooks and raw sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import ntz_literal, whole_seconds_between
from martflow.functions.text import brand_key
from martflow.sources.landing import SALES_CELLS, SALES_PREFIX, match_prefix

#: Standard sales columns of a workbook header, in order.
STANDARD_HEADER = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]

# White space as Java regex sees it, Unicode spaces included.
_WS = r"[\s\p{Z}]"


def file_inventory(files: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Files and bytes per (folder, extension, picked up by the sales load)."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    df = files.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("extension"),
        F.col("path").startswith(prefix).alias("matched"),
        "size_bytes",
    )
    return df.groupBy("folder", "extension", "matched").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("bytes")
    )


def schema_drift(files: DataFrame, standard: list[str] = STANDARD_HEADER) -> DataFrame:
    """Per file, how its header differs from the standard columns.

    Array higher-order functions compare names row by row; nothing is
    exploded or shuffled.
    """
    std = F.array(*[F.lit(s) for s in standard])
    std_lower = F.array(*[F.lit(s.lower()) for s in standard])
    header = F.col("header")
    missing = F.filter(std, lambda s: ~F.exists(header, lambda h: F.lower(h) == F.lower(s)))
    extra = F.filter(header, lambda h: ~F.exists(std, lambda s: F.lower(s) == F.lower(h)))
    case_differs = F.exists(header, lambda h: F.exists(std, lambda s: (F.lower(s) == F.lower(h)) & (s != h)))
    positions = F.transform(
        F.filter(header, lambda h: F.array_contains(std_lower, F.lower(h))),
        lambda h: F.array_position(std_lower, F.lower(h)),
    )
    reordered = positions != F.array_sort(positions)
    return files.select(
        "file_id", "path",
        missing.alias("missing"), extra.alias("extra"),
        case_differs.alias("case_differs"), reordered.alias("reordered"),
    )


def sales_quality_by_file(raw_with_source: DataFrame) -> DataFrame:
    """Counts of missing and suspicious cells per file."""
    marca = F.col("MARCA")
    stripped = F.regexp_replace(marca, f"^{_WS}+|{_WS}+$", "")

    def n(cond):
        return F.count(F.when(cond, 1))

    return raw_with_source.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("DATA_VENDA").isNull()).alias("null_date"),
        n(F.col("QTD_VENDA").isNull()).alias("null_qty"),
        n(marca.isNull()).alias("null_brand"),
        n(F.col("ID_MARCA").isNull()).alias("null_id"),
        n(F.col("QTD_VENDA") < 0).alias("negative_qty"),
        n(marca.rlike(f"^{_WS}*$")).alias("blank_brand"),
        n(marca != stripped).alias("padded_brand"),
    )


def quarantine_reason(start: str = "2019-01-01", end: str = "2024-01-01"):
    """The first reason a raw row cannot be counted, or null.

    Order: null date, date outside [start, end), null quantity, null or blank brand.
    """
    d = F.col("DATA_VENDA")
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    return (
        F.when(d.isNull(), "null_date")
        .when((d < lo) | (d >= hi), "date_out_of_range")
        .when(F.col("QTD_VENDA").isNull(), "null_quantity")
        .when(F.col("MARCA").isNull() | F.col("MARCA").rlike(f"^{_WS}*$"), "null_brand")
    )


def with_quarantine_reason(raw_with_source: DataFrame, start: str = "2019-01-01", end: str = "2024-01-01") -> DataFrame:
    cols = ["file_id", "row_num"] + SALES_CELLS
    return raw_with_source.select(
        "file_id", "row_num", quarantine_reason(start, end).alias("reason"), *[c for c in cols if c not in ("file_id", "row_num")]
    )


def late_file_arrivals(raw_with_source: DataFrame, files: DataFrame, late_days: int = 31) -> DataFrame:
    """Days from each file's newest sale (not after landing) to its landing."""
    f = files.select("file_id", "path", "landed_at")
    joined = raw_with_source.select("file_id", "DATA_VENDA").join(f, "file_id")
    newest = (
        joined.where(F.col("DATA_VENDA").isNotNull() & (F.col("DATA_VENDA") <= F.col("landed_at")))
        .groupBy("file_id", "path", "landed_at")
        .agg(F.max("DATA_VENDA").alias("newest_sale"))
    )
    lag = F.floor(whole_seconds_between("newest_sale", "landed_at") / F.lit(86400)).cast("int")
    return newest.select("file_id", "path", "landed_at", "newest_sale", lag.alias("lag_days")).withColumn(
        "late", F.col("lag_days") > late_days
    )


def copied_workbooks(raw_with_source: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of matched files whose first sheets hold the same multiset of rows.

    Each file gets an order-free fingerprint: its row count and two sums of
    independent 64-bit row hashes (each cell hashed with its null flag, so
    nulls are equal and never confused with a value). Files are grouped by
    fingerprint; only files in one fingerprint group are paired, so no
    file is ever compared with a file holding other rows.
    """
    cells = []
    for c in SALES_CELLS:
        cells += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(*cells).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *cells).cast("decimal(38,0)")
    prints = raw_with_source.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    matched = match_prefix(files).select("file_id", "path")
    fp = prints.join(matched, "file_id")
    a = fp.alias("a")
    b = fp.alias("b")
    pairs = a.join(
        b,
        (F.col("a._n") == F.col("b._n"))
        & (F.col("a._h1") == F.col("b._h1"))
        & (F.col("a._h2") == F.col("b._h2"))
        & (F.col("a.file_id") < F.col("b.file_id")),
    )
    return pairs.select(
        F.col("a.file_id").alias("file_id"), F.col("b.file_id").alias("other_file_id"),
        F.col("a.path").alias("path"), F.col("b.path").alias("other_path"),
    )


def summary_sheet_reconciliation(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Per workbook with a 'Resumo' sheet and one other sheet: summary totals
    per line against the detail sheet's sums.

    One aggregation over both sheets, each row routed to its side; no join of
    the two sides.
    """
    f = files.where(
        F.array_contains("sheet_names", "Resumo") & (F.size("sheet_names") == 2)
    ).select(
        "file_id",
        (F.array_position("sheet_names", "Resumo") - 1).cast("int").alias("_summary_index"),
    )
    rows = sheets.select("file_id", "sheet_index", "LINHA", "QTD_VENDA").join(f, "file_id")
    is_summary = F.col("sheet_index") == F.col("_summary_index")
    is_detail = F.col("sheet_index") == (1 - F.col("_summary_index"))
    g = rows.where(is_summary | is_detail).groupBy("file_id", F.col("LINHA").alias("linha")).agg(
        F.sum(F.when(is_summary, F.col("QTD_VENDA"))).alias("summary_qtd"),
        F.sum(F.when(is_detail, F.col("QTD_VENDA"))).alias("detail_qtd"),
    )
    return g.withColumn("diff", F.col("summary_qtd") - F.col("detail_qtd"))


def _names_per_key(raw: DataFrame, *extra: str) -> DataFrame:
    """Raw row counts per distinct (MARCA, extra...) with the folded brand key.

    Counting per exact name first keeps the NFC fold off the row path.
    """
    counts = raw.groupBy("MARCA", *extra).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.withColumn("brand_key", brand_key("MARCA"))


def brand_name_variants(raw: DataFrame) -> DataFrame:
    """Spellings per folded brand key, sorted by code point, with row counts."""
    k = _names_per_key(raw).where(F.col("brand_key").isNotNull())
    return k.groupBy("brand_key").agg(
        F.array_sort(F.collect_list("MARCA")).alias("variants"),
        F.count("MARCA").cast("int").alias("n_variants"),
        F.sum("_rows").alias("n_rows"),
    )


def brand_id_conflicts(raw: DataFrame) -> DataFrame:
    """(id, brand key) pairs where the id has several keys or the key several ids."""
    k = (
        _names_per_key(raw.where(F.col("ID_MARCA").isNotNull()), "ID_MARCA")
        .where(F.col("brand_key").isNotNull())
        .groupBy("ID_MARCA", "brand_key")
        .agg(F.sum("_rows").alias("n_rows"))
    )
    keys_per_id = F.count(F.lit(1)).over(Window.partitionBy("ID_MARCA"))
    ids_per_key = F.count(F.lit(1)).over(Window.partitionBy("brand_key"))
    return (
        k.withColumn("_kpi", keys_per_id)
        .withColumn("_ipk", ids_per_key)
        .where((F.col("_kpi") > 1) | (F.col("_ipk") > 1))
        .select(F.col("ID_MARCA").alias("id_marca"), "brand_key", "n_rows")
    )


def approx_top_brands(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Brand keys holding at least ``min_share`` of raw rows, with row counts.

    Counts are exact: a partial (map-side) count per name shrinks every
    partition to one row per name before the shuffle, so a hot brand costs
    nothing extra, and the fold runs on distinct names only. The total row
    count is one scalar read from Parquet metadata-friendly ``count()``.
    """
    total = raw.count()
    per_key = _names_per_key(raw).groupBy("brand_key").agg(F.sum("_rows").alias("_rows"))
    return per_key.where(
        F.col("brand_key").isNotNull() & (F.col("_rows") >= F.lit(total * min_share))
    ).select("brand_key", F.col("_rows").cast("double").alias("est_rows"))


def approx_quantity_quantiles(trusted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of units per trusted row for each line.

    ``percentile_approx`` keeps a bounded sketch per line and partition and
    merges sketches, so a hot line never gathers its rows in one place; the
    rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("qtd_venda", [0.5, 0.9, 0.99], accuracy)
    g = trusted.where(F.col("qtd_venda").isNotNull()).groupBy("linha").agg(q.alias("_q"))
    return g.select(
        "linha",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
