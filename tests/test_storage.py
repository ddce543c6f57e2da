"""Stored tables: whole-table replacement, partition-scoped overwrite and the
incremental merge."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import sales as S
from martflow.plans import incremental as INC
from martflow.plans import sales as jobs
from martflow.plans import steps


def test_failed_write_keeps_previous_version(spark, store):
    good = spark.range(5).withColumnRenamed("id", "x")
    store.write(good, "t.x")
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        store.write(bad, "t.x")
    assert sorted(r.x for r in store.read("t.x").collect()) == [0, 1, 2, 3, 4]


def test_write_replaces_and_skip_empty_keeps(spark, store):
    store.write(spark.range(3), "t.y")
    store.write(spark.range(10, 12), "t.y")
    assert sorted(r.id for r in store.read("t.y").collect()) == [10, 11]
    assert store.write(spark.range(0), "t.y", skip_empty=True) is None
    assert store.read("t.y").count() == 2


def test_string_columns_are_pinned(spark, store):
    store.write(spark.range(2).withColumn("v", F.lit(1.5)), "t.z", string_columns=["id"])
    assert dict(store.read("t.z").dtypes) == {"id": "string", "v": "double"}


def test_partition_overwrite_touches_only_new_partitions(spark, store):
    def put(rows, extend=False):
        staged = store.stage(spark.createDataFrame(rows, "ano int, mes int, v string"), "t.parts", replace_by=["ano", "mes"])
        store.publish({"t.parts": staged}, extend=extend)

    put([(2019, 1, "a"), (2019, 2, "b"), (None, None, "c")])
    old = store.read("t.parts")
    put([(2019, 2, "B")])
    put([(2019, 1, "A")], extend=True)
    got = {tuple(r) for r in store.read("t.parts", "v string, ano int, mes int").select("ano", "mes", "v").collect()}
    assert got == {(2019, 1, "a"), (2019, 1, "A"), (2019, 2, "B"), (None, None, "c")}
    assert {r.v for r in old.collect()} == {"a", "b", "c"}  # readers of the old version go on


def test_tables_change_together(spark, store):
    store.write(spark.range(1), "t.a")
    staged = {"t.a": store.stage(spark.range(2), "t.a"), "t.b": store.stage(spark.range(3), "t.b")}
    assert store.read("t.a").count() == 1 and not store.exists("t.b")
    other = type(store)(spark, store.root)
    other.write(spark.range(9), "t.c")  # another run publishes first
    store.publish(staged)
    assert [other.read(t).count() for t in ("t.a", "t.b", "t.c")] == [2, 3, 9]


def test_only_own_unused_versions_are_deleted(spark, store):
    store.write(spark.range(1), "t.a")
    other = type(store)(spark, store.root)
    other.write(spark.range(2), "t.a")
    other.write(spark.range(3), "t.a")
    other.stage(spark.range(4), "t.a")
    assert other.retire("t.a") == 2  # the current one and that of the first run
    assert store.retire("t.a") == 1 and store.read("t.a").count() == 3


def test_incremental_merge_equals_full_build_and_rerun_adds_nothing(spark, store, data_root):
    import datetime as dt

    sheets, files = jobs._landing(spark, f"{data_root}/sf0.001")
    INC.upsert_trusted(store, sheets, files, until=dt.datetime(2021, 1, 1))
    INC.upsert_trusted(store, sheets, files)
    first = store.read(INC.TABLE, INC.TRUSTED_SCHEMA).select(*S.TRUSTED_COLUMNS)
    n = first.count()
    assert INC.upsert_trusted(store, sheets, files) == 0
    full = S.trusted_from_landing(sheets, files).select(*S.TRUSTED_COLUMNS)
    assert n == full.count()
    assert first.exceptAll(full).count() == 0 and full.exceptAll(first).count() == 0


def test_merge_reads_only_touched_months(spark, store, data_root):
    sheets, files = jobs._landing(spark, f"{data_root}/sf0.001")
    INC.upsert_trusted(store, sheets, files)
    one = store.read(INC.TABLE, INC.TRUSTED_SCHEMA).where("ano_venda = 2021").limit(1)
    months = INC.touched_months(store, one)
    assert [(r.ano_venda, r.mes_venda) for r in months.select("ano_venda", "mes_venda").distinct().collect()] == [
        (r.ano_venda, r.mes_venda) for r in one.collect()]
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2021" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_store_works_without_success_markers(spark, store):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    old = conf.get(key)
    conf.set(key, "false")
    try:
        store.write(spark.range(3), "t.nomark")
        store.write(spark.range(5), "t.nomark")
        assert store.read("t.nomark").count() == 5
    finally:
        conf.set(key, old or "true")


def test_quarantine_and_clean_tables_split_the_raw_rows(spark, store, data_root):
    from martflow.plans import quality

    d = f"{data_root}/odd"
    quarantined = quality.sales_row_quarantine(spark, d, store=store)
    clean = store.read("clean.tb_vendas")
    raw = S.raw_sales(jobs._landing(spark, d)[0], jobs._landing(spark, d)[1])
    assert quarantined.count() + clean.count() == raw.count()
    assert quarantined.where("reason IS NULL").count() == 0
    assert "reason" not in clean.columns


def configured_modes(spark, d):
    from martflow.sources import landing

    return landing.search_modes(spark, d).collect()


def test_sale_days_can_be_stored(spark, tmp_path):
    """Column names that differ only in case can't be written to one table."""
    row = "1L AS file_id, 0 AS sheet_index, 1 AS row_num, 1L AS ID_MARCA, 'a' AS MARCA, 1L AS ID_LINHA, 'b' AS LINHA, 1L AS QTD_VENDA, '' AS OBS"
    spark.sql(f"SELECT {row}, timestamp_ntz'2023-05-06 07:08:09' AS DATA_VENDA").write.parquet(f"{tmp_path}/sheet_sales.parquet")
    spark.sql("SELECT 1L AS file_id, 'files/Base.xlsx' AS path").write.parquet(f"{tmp_path}/workbook_files.parquet")
    steps.date_format_day(spark, str(tmp_path)).write.parquet(f"{tmp_path}/days")
    assert [r.dia_venda for r in spark.read.parquet(f"{tmp_path}/days").collect()] == ["2023-05-06"]
