"""Sales jobs: landing -> raw.tb_vendas -> trusted.tb_vendas -> four refined marts,
plus reports over the trusted rows.

Each public function with the signature ``(spark, data_dir, ...)`` runs one
job over the landed tables in ``data_dir`` and returns its result as a
DataFrame. Jobs that store tables take a :class:`TableStore`; without one
they use a fresh folder under the session's warehouse folder.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import sales as S
from martflow.operators import sales_analytics as A
from martflow.operators import sales_quality as Q
from martflow.plans.incremental import TABLE as INCREMENTAL_TABLE
from martflow.plans.incremental import TRUSTED_SCHEMA, upsert_trusted
from martflow.sources import landing as L
from martflow.sources.catalog import publish
from martflow.sources.tables import EmptyInputError, TableStore, materialize

log = logging.getLogger(__name__)

RAW_TABLE = "raw.tb_vendas"
TRUSTED_TABLE = "trusted.tb_vendas"
#: Ids of landed files that were withdrawn; loads leave them out.
WITHDRAWN = "raw.withdrawn_files"


def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.sheet_rows(spark, data_dir), L.workbook_files(spark, data_dir)


def trusted_sales(spark: SparkSession, data_dir: str, prefix: str = L.SALES_PREFIX) -> DataFrame:
    """Trusted rows computed from the landed tables (not stored)."""
    sheets, files = _landing(spark, data_dir)
    return S.trusted_from_landing(sheets, files, prefix)


# ---------------------------------------------------------------------------
# Stored pipeline stages
# ---------------------------------------------------------------------------
def without_withdrawn(store: TableStore, files: DataFrame) -> DataFrame:
    """Landed ``files`` but those withdrawn from this store."""
    return files.join(store.read(WITHDRAWN), "file_id", "left_anti") if store.exists(WITHDRAWN) else files


def load_raw(store: TableStore, sheets: DataFrame, files: DataFrame, prefix: str = L.SALES_PREFIX) -> None:
    """Replace raw.tb_vendas with the first sheet of every file under ``prefix``.

    No matching file is an error raised before anything is written, so the
    old raw table stays.
    """
    matched = L.list_files(without_withdrawn(store, files), prefix)
    raw = S.raw_sales(sheets, matched, prefix)
    store.write(raw, RAW_TABLE, string_columns=["MARCA"])


def build_trusted(store: TableStore) -> bool:
    """Replace trusted.tb_vendas from the stored raw table unless the result is empty.

    Emptiness of the result equals emptiness of the input (nothing is
    filtered), so the cheap test runs on the raw table. Returns whether the
    table was written.
    """
    raw = store.read(RAW_TABLE)
    if _keeps_trusted(store, raw):
        return False
    store.write(_in_order(S.clean_sales(raw)), TRUSTED_TABLE)
    return True


def _keeps_trusted(store: TableStore, raw: DataFrame) -> bool:
    """Whether the old trusted table stays because there are no raw rows; without one that is an error."""
    if not raw.isEmpty():
        return False
    if not store.exists(TRUSTED_TABLE):
        raise EmptyInputError("raw sales are empty and there is no earlier trusted table")
    log.warning("raw sales are empty; trusted.tb_vendas is kept as it was")
    return True


def _in_order(trusted: DataFrame) -> DataFrame:
    """Standard trusted columns first, then all others."""
    ordered = [c for c in S.TRUSTED_COLUMNS if c in trusted.columns]
    return trusted.select(*ordered, *[F.col(f"`{c}`") for c in trusted.columns if c not in ordered])


def build_mart(store: TableStore, label: str) -> None:
    """Replace one refined mart from the stored trusted table (always rewritten)."""
    table, keys = S.MARTS[label]
    store.write(S.sales_by(store.read(TRUSTED_TABLE), *keys), table)


def read_marts(store: TableStore) -> DataFrame:
    return S.stack_marts({label: store.read(table) for label, (table, _) in S.MARTS.items()})


STAGES = ["raw", "trusted", *S.MARTS]


def refresh_sales(
    store: TableStore, sheets: DataFrame | None, files: DataFrame | None, prefix: str = L.SALES_PREFIX, run_id: str | None = None,
    stop_after: str | None = None, workbooks: DataFrame | None = None,
    also: dict[str, dict] | None = None,
) -> DataFrame | None:
    """The daily refresh: raw, then trusted, then the four marts, each stage
    reading what the one before wrote.

    All tables change together once every stage has finished; until then, and
    after a failure, readers see the old ones. An empty trusted result keeps the old trusted table. The marts come from one
    sum by brand, line and month, so trusted rows are read once.

    With a ``run_id`` each finished stage is recorded in the store; running
    again with the same id resumes after the last finished stage. ``stop_after`` ends the
    run after the named stage (to resume later) and returns nothing. With ``workbooks``
    (``path``, ``content``) the raw stage decodes these objects, every column included, instead of reading the landed cell table.
    Staged versions in ``also`` are published together with the tables of the run.
    """
    if run_id and store.stage_result(run_id, "published"):
        log.info("run %s has already finished", run_id)
        return read_marts(store)
    staged: dict[str, dict] = {}
    sums: list[DataFrame] = []

    def raw() -> dict:
        if workbooks is not None:
            return store.stage(S.raw_from_workbooks(workbooks, "path"), RAW_TABLE)
        return store.stage(S.raw_sales(sheets, L.list_files(without_withdrawn(store, files), prefix), prefix), RAW_TABLE, string_columns=["MARCA"])

    def trusted() -> dict:
        rows = store.read_staged(RAW_TABLE, staged[RAW_TABLE])
        if _keeps_trusted(store, rows):
            return {}
        return store.stage(_in_order(S.clean_sales(rows)), TRUSTED_TABLE)

    def mart(label: str) -> dict:
        if not sums:
            rows = store.read_staged(TRUSTED_TABLE, staged[TRUSTED_TABLE]) if TRUSTED_TABLE in staged else store.read(TRUSTED_TABLE)
            sums.append(materialize(S.sales_by(rows, "marca", "linha", "ano_venda", "mes_venda")))
        return store.stage(S.mart(sums[0], label), S.MARTS[label][0])

    for stage in STAGES:
        table = {"raw": RAW_TABLE, "trusted": TRUSTED_TABLE}.get(stage) or S.MARTS[stage][0]
        done = store.stage_result(run_id, stage) if run_id else None
        if done is None:
            done = raw() if stage == "raw" else trusted() if stage == "trusted" else mart(stage)
            if run_id:
                store.mark_stage(run_id, stage, done)
        if done:
            staged[table] = done
        if stage == stop_after:
            return None
    store.publish(staged | (also or {}))
    if run_id:
        store.mark_stage(run_id, "published", {"tables": sorted(staged)})
    return read_marts(store)


# ---------------------------------------------------------------------------
# (spark, data_dir) jobs
# ---------------------------------------------------------------------------
def raw_sales_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                     prefix: str = L.SALES_PREFIX) -> DataFrame:
    """Load the first sheet of every workbook under ``prefix`` into raw.tb_vendas."""
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    load_raw(store, sheets, files, prefix)
    return store.read(RAW_TABLE)


def trusted_sales_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh raw, then build trusted.tb_vendas from it; returns the stored trusted table."""
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    load_raw(store, sheets, files)
    build_trusted(store)
    return store.read(TRUSTED_TABLE).select(*S.TRUSTED_COLUMNS)


def _mart_job(spark: SparkSession, data_dir: str, label: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark)
    if not store.exists(TRUSTED_TABLE):
        sheets, files = _landing(spark, data_dir)
        load_raw(store, sheets, files)
        build_trusted(store)
    build_mart(store, label)
    table, keys = S.MARTS[label]
    return store.read(table).select(*keys, "qtd_venda")


def sales_by_year_month(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per year and month, stored as refined.tb_vendas_ano_mes."""
    return _mart_job(spark, data_dir, "ano_mes", store)


def sales_by_brand_line(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per brand and line, stored as refined.tb_vendas_marca_linha."""
    return _mart_job(spark, data_dir, "marca_linha", store)


def sales_by_brand_year_month(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per brand, year and month, stored as refined.tb_vendas_marca_ano_mes."""
    return _mart_job(spark, data_dir, "marca_ano_mes", store)


def sales_by_line_year_month(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per line, year and month, stored as refined.tb_vendas_linha_ano_mes."""
    return _mart_job(spark, data_dir, "linha_ano_mes", store)


def daily_sales_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the whole daily refresh and return the four marts stacked with a label."""
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    return refresh_sales(store, sheets, files)


def sales_refresh_restart(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Resumable daily refresh: stages already finished under ``run_id`` are
    skipped, the rest run; the tables left equal one clean run. Without a
    ``run_id`` the landed files name the run, so new or replaced files start afresh."""
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    if run_id is None:
        mark = F.xxhash64("file_id", "path", "landed_at")
        seen = files.agg(F.count("*").alias("n"), F.sum(mark.cast("decimal(38,0)")).alias("marks")).first()
        run_id = f"files-{seen['n']}-{seen['marks']}"
    return refresh_sales(store, sheets, files, run_id=run_id)


# ---------------------------------------------------------------------------
# Reports over trusted rows (computed, not stored)
# ---------------------------------------------------------------------------
def brand_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per brand and month against the month before."""
    return A.brand_month_over_month(trusted_sales(spark, data_dir))


def brand_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative units per brand, month by month."""
    return A.brand_running_total(trusted_sales(spark, data_dir))


def line_moving_average_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing average of units per line."""
    return A.line_moving_average_3m(trusted_sales(spark, data_dir))


def line_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per line and year against the year before."""
    return A.line_year_over_year(trusted_sales(spark, data_dir))


def brand_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of a month's units."""
    return A.brand_month_share(trusted_sales(spark, data_dir))


def top_brands_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling brand names per month, ties kept."""
    return A.top_brands_per_month(trusted_sales(spark, data_dir))


def brand_line_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per brand and line, one column per year 2019-2023."""
    return A.brand_line_year_pivot(trusted_sales(spark, data_dir))


def returns_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units returned per brand and month."""
    return A.returns_by_brand_month(trusted_sales(spark, data_dir))


def brand_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per brand and day."""
    return A.brand_daily_sales(trusted_sales(spark, data_dir))


def sales_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per line and weekday."""
    return A.sales_weekday_profile(trusted_sales(spark, data_dir))


def sales_by_normalized_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per folded brand key and month."""
    return A.sales_by_normalized_brand_month(trusted_sales(spark, data_dir))


def distinct_brands_per_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brand names and brand keys per line and month."""
    return A.distinct_brands_per_line_month(trusted_sales(spark, data_dir))


def sales_cube_brand_line_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube of units over brand, line and year."""
    return A.sales_cube_brand_line_year(trusted_sales(spark, data_dir))


def sales_rollup_brand_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with brand/line/month subtotals."""
    return A.sales_rollup_brand_line_month(trusted_sales(spark, data_dir))


def sales_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand months far from the brand's usual level."""
    return A.sales_anomaly_flags(trusted_sales(spark, data_dir))


def approx_quantity_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of units per trusted row for each line."""
    return Q.approx_quantity_quantiles(trusted_sales(spark, data_dir))


def duplicate_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted rows formed from more than one raw row."""
    sheets, files = _landing(spark, data_dir)
    return A.duplicate_sales_report(S.trusted_rows(S.raw_sales(sheets, files)))


def same_day_merge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per month removed by de-duplication."""
    sheets, files = _landing(spark, data_dir)
    raw = S.raw_sales(sheets, files)
    return A.same_day_merge_loss(raw, S.clean_sales(raw))


def mart_checks(trusted: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Values behind the six consistency checks, computed in one job.

    Rows: each mart's total, the number of months where a name-level mart
    summed over its name differs from the year/month mart, and the trusted
    total.
    """
    checks = [
        m.agg(F.sum("qtd_venda").alias("v")).select(F.lit(f"total_{label}").alias("check"), "v")
        for label, m in marts.items()
    ]
    base = marts["ano_mes"].select(F.col("ano_venda").alias("_a"), F.col("mes_venda").alias("_m"), "qtd_venda")
    for label in ("marca_ano_mes", "linha_ano_mes"):
        rolled = S.sales_by(marts[label], "ano_venda", "mes_venda").withColumnRenamed("qtd_venda", "_r")
        j = rolled.join(
            base,
            rolled["ano_venda"].eqNullSafe(base["_a"]) & rolled["mes_venda"].eqNullSafe(base["_m"]),
            "full_outer",
        )
        bad = j.where(~F.col("_r").eqNullSafe(F.col("qtd_venda")))
        checks.append(bad.agg(F.count(F.lit(1)).alias("v")).select(F.lit(f"rollup_{label}").alias("check"), "v"))
    checks.append(trusted.agg(F.sum("qtd_venda").alias("v")).select(F.lit("trusted_total").alias("check"), "v"))
    return reduce(DataFrame.unionByName, checks)


def mart_consistency_check(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Check that the stored marts agree with the stored trusted table and with each other; fails the
    run when a check fails. A store without marts is refreshed first."""
    store = store or TableStore(spark)
    if not all(store.exists(table) for table, _ in S.MARTS.values()):
        daily_sales_refresh(spark, data_dir, store)
    marts = {label: store.read(table) for label, (table, _) in S.MARTS.items()}
    values = {r["check"]: r["v"] for r in mart_checks(store.read(TRUSTED_TABLE), marts).collect()}
    t = values.pop("trusted_total")
    rows = []
    for label in S.MARTS:
        rows.append((f"total_{label}", values[f"total_{label}"] == t))
    for label in ("marca_ano_mes", "linha_ano_mes"):
        rows.append((f"rollup_{label}", values[f"rollup_{label}"] == 0))
    failed = [c for c, ok in rows if not ok]
    if failed:
        raise AssertionError(f"sales mart checks failed: {failed}")
    return spark.createDataFrame(rows, "check string, passed boolean")


def sales_partitioned_write(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store trusted rows partitioned by (ano_venda, mes_venda), replacing only
    the partitions present in the new rows; returns the stored table."""
    store = store or TableStore(spark)
    name = "trusted.tb_vendas_by_month"
    store.publish({name: store.stage(trusted_sales(spark, data_dir), name, replace_by=["ano_venda", "mes_venda"])})
    return store.read(name, TRUSTED_SCHEMA).select(*S.TRUSTED_COLUMNS)


def incremental_trusted_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                               first_cutoff: datetime = datetime(2022, 1, 1)) -> DataFrame:
    """Merge newly landed workbooks into the trusted table, as two daily runs:
    the first merges files landed up to ``first_cutoff``, the second merges
    everything landed after the stored watermark. Returns the table."""
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    upsert_trusted(store, sheets, files, until=first_cutoff)
    upsert_trusted(store, sheets, files)
    return store.read(INCREMENTAL_TABLE, TRUSTED_SCHEMA).select(*S.TRUSTED_COLUMNS)


def sales_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store and month; the store is named by the workbook's file name."""
    return S.store_months(*_landing(spark, data_dir))


def month_total_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sales month's total changed from day to day as workbooks landed."""
    return S.month_restatements(*_landing(spark, data_dir))


def sales_version_retention(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Reload the raw table with the files landed up to each year's end, deleting every version that is replaced.

    Each load is recorded, so a run that is cut off goes on after its last load; the records go when the run has finished.
    """
    store = store or TableStore(spark)
    sheets, files = _landing(spark, data_dir)
    matched = L.match_prefix(files)
    years = sorted(r[0] for r in matched.select(F.year("landed_at")).distinct().collect())  # one row per year
    run_id, loads = f"yearly-{'-'.join(map(str, years))}", []
    for year in years:
        load = store.stage_result(run_id, str(year))
        if load is None:
            store.write(S.raw_sales(sheets, matched.where(F.year("landed_at") <= year)), RAW_TABLE, string_columns=["MARCA"])
            total = store.read(RAW_TABLE).agg(F.count("*").alias("n"), F.sum("QTD_VENDA").alias("q")).first()
            load = {"landed_year": year, "n_rows": total["n"], "qtd_venda": total["q"], "versions_left": store.retire(RAW_TABLE)}
            store.mark_stage(run_id, str(year), load)
        loads.append(tuple(load.values()))
    store.forget_run(run_id)
    return spark.createDataFrame(loads, "landed_year int, n_rows bigint, qtd_venda bigint, versions_left int")


def trusted_sales_export(spark: SparkSession, data_dir: str, root: str | None = None, database: str = "published") -> DataFrame:
    """Publish trusted rows as CSV and as JSON under catalog names, and return both copies as read back by name."""
    # both copies are written from the same rows, which are computed once and kept on the executors' disks meanwhile
    trusted, copies = trusted_sales(spark, data_dir).select(*S.TRUSTED_COLUMNS).persist(StorageLevel.DISK_ONLY), []
    try:
        for kind, options in (("csv", {"header": True, "sep": ";"}), ("json", {})):
            name = f"{database}.tb_vendas_{kind}"
            publish(trusted, name, kind, options, root)
            copies.append(spark.table(name).select(F.lit(kind).alias("format"), *S.TRUSTED_COLUMNS))
    finally:
        trusted.unpersist()
    return reduce(DataFrame.unionByName, copies)
