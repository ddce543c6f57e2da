"""Workbook source: workbooks are written as literal XML here, so the reader
and the test cannot share a mistake."""

import datetime as dt
import os
import zipfile

import pytest

from martflow.operators import sales as S
from martflow.plans import workbooks as jobs
from martflow.sources import workbooks as W
from martflow.sources.landing import SALES_CELLS
from martflow.sources.workbook_writer import write_workbooks
from pyspark.sql import types as T

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
     'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
SCHEMA = T.StructType([T.StructField(c, S.RAW_TYPES[c]) for c in SALES_CELLS])


def workbook(path, sheets, shared=None, date1904=False):
    """sheets: list of (name, part file name, sheetData xml)."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS}>{pr}<sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/{part}"/>' for i, (_, part, _) in enumerate(sheets))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for _, part, data in sheets:
            z.writestr(f"xl/worksheets/{part}", f"<worksheet {NS}><sheetData>{data}</sheetData></worksheet>")
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared}</sst>")


HEADER = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Id_Marca</t></is></c><c r="B1" t="s"><v>0</v></c>'
          '<c r="C1" t="inlineStr"><is><t>LINHA</t></is></c><c r="D1" t="inlineStr"><is><t>data_venda</t></is></c>'
          '<c r="E1" t="inlineStr"><is><t>QTD_VENDA</t></is></c><c r="F1" t="inlineStr"><is><t>EXTRA</t></is></c></row>')
SHARED = "<si><t>MARCA</t></si><si><r><t>Belv</t></r><r><t>ária</t></r></si><si><t>Maquiagem</t></si>"


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "bucket"
    rows = (
        HEADER
        + '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>'
          '<c r="D2"><v>43466</v></c><c r="E2"><v>3</v></c></row>'
        # skipped cells, a numeric brand name, a formula with its cached value, an error cell
        + '<row r="3"><c r="B3"><v>7</v></c><c r="D3"><v>43466.75</v></c><c r="E3"><f>1+1</f><v>2</v></c>'
          '<c r="A3" t="e"><v>#N/A</v></c></row>'
        + '<row r="4"/><row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5" t="inlineStr"><is><t> padded </t></is></c></row>'
    )
    workbook(str(root / "files/Base 1.xlsx"), [("Resumo2", "sheet9.xml", rows), ("Other", "sheet1.xml", HEADER)], SHARED)
    workbook(str(root / "files/Base_old/x.xlsx"),
             [("Plan1", "sheet1.xml", HEADER + '<row r="2"><c r="D2"><v>42004</v></c></row>')], SHARED, date1904=True)
    workbook(str(root / "files/Base_2.xlsx"), [("Plan1", "sheet1.xml", HEADER)], SHARED)
    workbook(str(root / "files/Other.xlsx"), [("Plan1", "sheet1.xml", HEADER + '<row r="2"><c r="A2"><v>1</v></c></row>')], SHARED)
    return str(root)


def test_prefix_matches_nested_and_any_extension(spark, landing):
    names = sorted(r.path.rsplit("bucket/", 1)[1] for r in W.list_objects(spark, landing, "files/Base").collect())
    assert names == ["files/Base 1.xlsx", "files/Base_2.xlsx", "files/Base_old/x.xlsx"]
    with pytest.raises(FileNotFoundError):
        W.list_objects(spark, landing, "files/Nothing")


def test_cells_are_typed_and_aligned(spark, landing):
    rows = W.read_workbooks(spark, landing, "files/Base", SCHEMA).collect()
    got = {(r.path.rsplit("bucket/", 1)[1], r.row_num): r for r in rows}
    assert set(got) == {("files/Base 1.xlsx", 2), ("files/Base 1.xlsx", 3), ("files/Base 1.xlsx", 4), ("files/Base 1.xlsx", 5),
                        ("files/Base_old/x.xlsx", 2)}
    r2 = got[("files/Base 1.xlsx", 2)]
    assert (r2.ID_MARCA, r2.MARCA, r2.LINHA, r2.DATA_VENDA, r2.QTD_VENDA, r2.ID_LINHA, r2.OBS) == (
        7, "Belvária", "Maquiagem", dt.datetime(2019, 1, 1), 3, None, None)
    r3 = got[("files/Base 1.xlsx", 3)]
    assert (r3.ID_MARCA, r3.MARCA, r3.DATA_VENDA, r3.QTD_VENDA) == (None, "7", dt.datetime(2019, 1, 1, 18), 2)
    r5 = got[("files/Base 1.xlsx", 5)]
    assert (r5.ID_MARCA, r5.MARCA) == (1, " padded ")
    assert got[("files/Base_old/x.xlsx", 2)].DATA_VENDA == dt.datetime(2019, 1, 1)


def test_corrupt_workbook_names_the_file(spark, tmp_path):
    root = tmp_path / "bad"
    os.makedirs(root / "files")
    (root / "files/Base broken.xlsx").write_bytes(b"not a zip")  # made-up corrupt file for the test
    with pytest.raises(Exception, match="Base broken.xlsx"):
        W.read_workbooks(spark, str(root), "files/Base", SCHEMA).collect()


def test_workbooks_feed_the_trusted_step(spark, landing):
    raw = W.read_workbooks(spark, landing, "files/Base", SCHEMA).drop("path", "row_num")
    trusted = S.clean_sales(raw)
    assert trusted.count() == 5  # the empty sheet row counts as one


def test_refresh_from_folder(spark, store, landing):
    marts = jobs.workbook_folder_refresh(spark, landing, store=store)
    got = {(r.ano_venda, r.mes_venda, r.qtd_venda) for r in marts.where("mart = 'ano_mes'").collect()}
    assert got == {(2019, 1, 5), (None, None, None)}
    assert "EXTRA" in store.read("raw.tb_vendas").columns and "extra" in store.read("trusted.tb_vendas").columns


def test_unreadable_workbook_leaves_every_table(spark, store, landing):
    jobs.workbook_folder_refresh(spark, landing, store=store)
    before = store.published()
    with open(f"{landing}/files/Base broken.xlsx", "wb") as f:
        f.write(b"not a zip")  # made-up corrupt file for the test
    with pytest.raises(Exception, match="Base broken.xlsx"):
        jobs.workbook_folder_refresh(spark, landing, store=store)
    assert store.published() == before


STYLES = ('<numFmts><numFmt numFmtId="170" formatCode="[Red]&quot;dia&quot; dd/mm"/><numFmt numFmtId="171" formatCode="0.0 &quot;dm&quot;"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>')


def one_sheet(tmp_path, name, header, *rows, **options):
    """A workbook whose cells are given as (attributes, inner XML); returns its bytes."""
    lines = [[("t=\"inlineStr\"", f"<is><t>{h}</t></is>") for h in header], *rows]
    data = "".join(f'<row r="{i}">' + "".join(f'<c r="{chr(65 + k)}{i}" {c[0]}>{c[1]}</c>' for k, c in enumerate(line) if c) + "</row>"
                   for i, line in enumerate(lines, 1))
    path = str(tmp_path / "books" / name)
    workbook(path, [("P", "sheet1.xml", data)], **options)
    with zipfile.ZipFile(path, "a") as z:
        z.writestr("xl/styles.xml", f"<styleSheet {NS}>{STYLES}</styleSheet>")
    with open(path, "rb") as f:
        return f.read()


def n(value, style=0):
    return f's="{style}"', f"<v>{value}</v>"


def text(value, kind="inlineStr"):
    return f't="{kind}"', f"<is><t>{value}</t></is>" if kind == "inlineStr" else f"<v>{value}</v>"


def test_texts_and_dates_are_exact(tmp_path):
    shared = "<si><t>Mara</t><rPh><t>hint</t></rPh></si><si><r><t> a_x000D_</t></r><r><t xml:space='preserve'>b </t></r></si>"
    rows = [[n(0, 1), text(0, "s")], [n(59, 1), text(1, "s")], [n(61.99999999, 2), text("")], [("t=\"d\"", "<v>1899-12-31T10:00:00</v>"), n("7")],
            [n(43466), n("7.50")], [n(2, 3), ("t=\"e\"", "<v>#N/A</v>")], [None, n("12345678901234567890")]]
    sheet = W.open_sheet(one_sheet(tmp_path, "a.xlsx", ["d", "t"], *rows, shared=shared))
    got = [[W.typed(cells.get(i), k, False) for i, k in enumerate((T.TimestampNTZType(), T.StringType()))] for _, cells in sheet.rows]
    assert got == [[dt.datetime(1899, 12, 31), "Mara"], [dt.datetime(1900, 2, 28), " a\rb "], [dt.datetime(1900, 3, 2), ""],
                   [dt.datetime(1899, 12, 31, 10), "7"], [dt.datetime(2019, 1, 1), "7.5"], [dt.datetime(1900, 1, 2), None], [None, "12345678901234567890"]]


def test_types_hold_all_values_in_any_order(spark, tmp_path):
    head = ["id", "marca", "day", "part", "mixed", "flag", "none", " ", "ID"]
    first = one_sheet(tmp_path, "1.xlsx", head, [n(1), n(7), n(43466, 1), n(1), n(1), ("t=\"b\"", "<v>1</v>"), ("t=\"e\"", "<v>#N/A</v>"), n(1), n(1)])
    second = one_sheet(tmp_path, "2.xlsx", [h.upper() for h in head[:5]], [n(2), text("x"), ("t=\"d\"", "<v>2019-01-02</v>"), n(1.5), n(43466, 1)], [None] * 5)
    rows = [(1, bytearray(first)), (2, bytearray(second))]
    expected = {("ID", "bigint", 2, 2), ("MARCA", "string", 2, 2), ("DAY", "timestamp_ntz", 2, 2), ("PART", "double", 2, 2),
                ("MIXED", "string", 2, 2), ("FLAG", "boolean", 1, 1), ("NONE", "string", 1, 0)}
    for files in (rows, rows[::-1]):
        table = spark.createDataFrame(files, "file_id long, content binary")
        columns = W.infer_columns(table)
        assert {tuple(r) for r in columns.collect()} == expected
    raw = S.raw_from_workbooks(table, "file_id", columns)
    assert {(r.ID, r.MARCA, r.DAY, r.PART, r.MIXED, r.FLAG) for r in raw.collect()} == {
        (1, "7", dt.datetime(2019, 1, 1), 1.0, "1", True), (2, "x", dt.datetime(2019, 1, 2), 1.5, "2019-01-01", None), (None,) * 6}


def test_report_workbooks_keep_every_text_and_replace_the_last_ones(spark, store):
    # made-up names that are easily damaged
    names = [None, "", " a ", "A", "a", "x\ny\r\n", "_x0041_", "<&>\"'", "\x01\t", "é/\U0001f600", "1"]
    rows = [(line, year, name, 7 if name else None) for line in names for year in (2020, 2021) for name in names]
    df = spark.createDataFrame(rows, "linha string, ano_venda bigint, marca string, qtd bigint")
    folder, staged = store.stage_files("reports")
    assert write_workbooks(df, "linha", "ano_venda", folder) == len(names)
    store.publish({"reports": staged})
    back = W.read_workbooks(spark, folder, "", df.schema, sheet=None).drop("path", "row_num")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    again, staged = store.stage_files("reports")
    write_workbooks(df.where("linha = 'a'"), "linha", "ano_venda", again)
    store.publish({"reports": staged})
    assert store.retire("reports") == 1
    assert W.read_workbooks(spark, again, "", df.schema, sheet=None).select("path").distinct().count() == 1
