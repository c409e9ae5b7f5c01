"""Workbook decoding: workbooks built here with the standard library decode to the expected
sheet rows; broken files are reported, not fatal.  All contents are made up for the tests."""

from __future__ import annotations

import io
import zipfile

from annexa.operators import files as FO
from annexa.sources import workbooks as WB
from annexa.sources import xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(sheets: dict[str, str], shared: list[str], styles: str | None = None) -> bytes:
    """A minimal workbook; sheets map name -> sheetData XML.  Relationship ids are listed
    in reverse order to check that sheets are resolved by id, not by position."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        entries = "".join(
            f'<sheet name="{n.replace("&", "&amp;")}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)
        )
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in reversed(range(len(names)))
        )
        rels += ('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                 'relationships/sharedStrings" Target="sharedStrings.xml"/>')
        if styles:
            rels += ('<Relationship Id="rIdT" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                     'relationships/styles" Target="styles.xml"/>')
            z.writestr("xl/styles.xml", styles)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        sis = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
        sis += "<si><r><t>rich </t></r><r><t>text</t></r></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sis}</sst>")
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")
    return buf.getvalue()


STYLES = (f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
          '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>')

SHEET1 = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>2016</v></c><c r="AB1"><v>0.1</v></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><t xml:space="preserve"> 12.5 </t></is></c>'
    '<c r="C3"><f>ROUND(1,2)</f><v>1.25</v></c><c r="D3" t="e"><v>#N/A</v></c>'
    '<c r="E3" t="s"><v>1</v></c><c r="F3" s="1"><v>45292</v></c><c r="G3" t="s"><v>2</v></c>'
    '<c r="H3" s="2"><v>3</v></c></row>'
    '<row r="4"><c r="A4" t="e"><v>#DIV/0!</v></c></row>'
)


def test_decode_cells_by_position():
    content = make_xlsx({"Cuadro 5 ": SHEET1, "B&C": '<row r="2"><c r="A2"><v>7</v></c></row>'},
                        ["Concepto", "NA"], STYLES)
    status, sheets = xlsx.decode_workbook(content)
    assert status == "ok"
    assert [(p, n) for p, n, _ in sheets] == [(1, "Cuadro 5 "), (2, "B&C")]
    rows = dict(sheets[0][2])
    assert sorted(rows) == [0, 1, 2]
    assert rows[0][0] == "Concepto" and rows[0][2] == "2016" and rows[0][27] == "0.1" and len(rows[0]) == 28
    assert rows[1] == []
    assert rows[2] == [None, " 12.5 ", "1.25", None, None, "2024-01-01", "rich text", "3"]
    assert dict(sheets[1][2]) == {0: [], 1: ["7"]}


def test_unreadable_files_and_inventory(spark):
    good = make_xlsx({"Hoja": '<row r="1"><c r="A1"><v>1</v></c></row>'}, [])
    files = spark.createDataFrame(
        [("in/a.xlsx", good), ("in/a (copia).xlsx", good), ("in/~$a.xlsx", b"\x00lock"),
         ("in/old.xls", b"\xd0\xcf\x11\xe0junk"), ("in/cut.xlsx", good[: len(good) // 2]), ("in/zero.xlsx", b""),
         ("in/notes.csv", b"a,b")],
        "path string, content binary",
    )
    matching = WB.matching_files(files)
    inventory = {(r["path"], r["status"], r["sheet"]) for r in WB.sheet_inventory(matching).collect()}
    assert inventory == {
        ("in/a.xlsx", "ok", "Hoja"), ("in/a (copia).xlsx", "ok", "Hoja"), ("in/~$a.xlsx", "unreadable", None),
        ("in/old.xls", "unreadable", None), ("in/cut.xlsx", "unreadable", None), ("in/zero.xlsx", "unreadable", None),
    }
    decoded = WB.decode_workbooks(matching)
    rows = WB.sheet_rows_of(decoded).collect()
    assert sorted(r["path"] for r in rows) == ["in/a (copia).xlsx", "in/a.xlsx"]
    copies = {r["path"]: r["n_copies"] for r in FO.duplicate_contents(files).collect()}
    assert copies == {"in/a.xlsx": 2, "in/a (copia).xlsx": 2}
    manifest = FO.file_manifest(files, "*.xls*", "2024-05-02T10:15:02").collect()
    assert len(manifest) == 6 and {r["ingested_at"] for r in manifest} == {"2024-05-02T10:15:02"}
    lock = [r for r in manifest if r["file"] == "~$a.xlsx"][0]
    assert lock["size_bytes"] == 5
