import pytest
from pyspark.sql import functions as F

from martflow.plans import sales
from martflow.sources.catalog import _codes, _encoded, publish

TEXTS = [None, "", "%", "%0025", " a ", "a;b", '"q"', '""', "x\\", "\n", "a\r\nb", "é", "é", "null", "\\N", "#c", "a,b", "\t", "0", " x", "😀"]


@pytest.mark.parametrize("kind, options", [("csv", {"header": True, "sep": ";"}), ("csv", {"sep": "|", "quote": "'"}), ("csv", {}), ("json", {}), ("orc", {})])
def test_published_rows_come_back_by_name(spark, tmp_path, kind, options):
    rows = [(i, t, i / 4, i % 2 == 0) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "i bigint, t string, x double, b boolean")
    publish(table.limit(1), "exports.texts", kind, options, str(tmp_path))
    publish(table, "exports.texts", kind, options, str(tmp_path))
    back = spark.table("exports.texts")
    assert back.dtypes == table.dtypes
    assert sorted(map(tuple, back.collect())) == rows


def test_each_text_is_encoded_once(spark):
    plan = spark.range(1).select(_encoded(F.col("id").cast("string"), _codes({})).alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("%0025") == 1


def test_both_exports_are_written_from_rows_computed_once(spark, tmp_path, monkeypatch):
    types = "id_marca bigint, marca string, id_linha bigint, linha string, qtd_venda bigint, mes_venda int, ano_venda int, data_venda string"
    rows = [(1, "", 1, None, 2, 1, 2020, "2020-01-02"), (None,) * 8, (None,) * 8]
    changing = spark.createDataFrame(rows, types).withColumn("obs", F.expr("reflect('java.util.UUID', 'randomUUID')"))  # new texts whenever rows are computed
    monkeypatch.setattr(sales, "trusted_sales", lambda *_: changing)
    both = sales.trusted_sales_export(spark, "", str(tmp_path), "exports_once").collect()
    csv, json = (sorted((tuple(r)[1:] for r in both if r["format"] == kind), key=repr) for kind in ("csv", "json"))
    assert len(csv) == 3 and csv == json
