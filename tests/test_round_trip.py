"""Round trip: random series laid out as annex sheets, written as .xlsx workbooks, decoded
and extracted give back exactly the generated values, whatever the partitioning.

All series, labels and workbooks here are generated for the test.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from xml.sax.saxutils import escape

import pytest

from annexa.operators import extract as X
from annexa.sources import workbooks as WB
from tests.test_workbooks import make_xlsx

QUARTERS = ["I", "II", "III", "IV"]
MONTHS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
SPEC_SCHEMA = (
    "spec_id int, layout string, sheet string, row_code string, row_label string, measure_pos int, "
    "indicator string, source string, unit string, frequency string"
)


def col_name(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def sheet_xml(grid) -> str:
    rows = []
    for r, cells in enumerate(grid):
        cs = []
        for c, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{col_name(c)}{r + 1}"
            if isinstance(v, float):
                cs.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif isinstance(v, int):
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        if cs:
            rows.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
    return "".join(rows)


def quarters_sheet(rnd, years):
    values = {(y, q): (round(rnd.uniform(1, 999), 2) if rnd.random() > 0.15 else None)
              for y in years for q in range(1, 5)}
    header = ["Clasificación Cuentas Nacionales", "Concepto"]
    periods = [None, None]
    target = ["AN112", "Otros edificios y estructuras"]
    other = ["AN111", "Vivienda"]
    for y in years:
        header += [y, None, None, None]
        periods += QUARTERS
        target += [values[(y, q)] if values[(y, q)] is not None else "n.d." for q in range(1, 5)]
        other += [rnd.uniform(1, 9) for _ in range(4)]
    grid = [["Cuadro 5"], [], header, periods, other, target, [], header, periods, ["AN112", "Otros", 1.0]]
    expected = {(dt.date(y, q * 3, calendar.monthrange(y, q * 3)[1]), v) for (y, q), v in values.items()
                if v is not None}
    return grid, expected


def months_sheet(rnd, years):
    values = {(y, m): float(rnd.randint(100, 9999)) for y in years for m in range(1, 13)}
    header, periods, target = ["Concepto"], [None], ["Construcción "]
    for y in years:
        header += [y] + [None] * 12
        periods += MONTHS + ["Promedio"]
        target += [values[(y, m)] for m in range(1, 13)] + [0.0]
    grid = [["Concepto", "Total nacional"], header, periods, ["Ocupados"] + [1.0] * (len(header) - 1), target]
    expected = {(dt.date(y, m, 1), v) for (y, m), v in values.items()}
    return grid, expected


def periods_sheet(rnd, years):
    grid = [[None, "Anexo A3"], [None, "Año", "Trimestre", "Total"], [None, None, None, None, "4001"]]
    expected = set()
    for y in years:
        for q in range(1, 5):
            total, first = round(rnd.uniform(50, 200), 1), round(rnd.uniform(50, 200), 1)
            grid.append([None, y if q == 1 else None, QUARTERS[q - 1], total, first, 1.0, 1.0, 1.0, 1.0])
            expected.add((dt.date(y, q * 3, calendar.monthrange(y, q * 3)[1]), total))
    return grid, expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_layouts_survive_xlsx_round_trip(spark, seed):
    rnd = random.Random(seed)
    years = list(range(rnd.randint(1999, 2010), rnd.randint(2012, 2020)))
    q_grid, q_exp = quarters_sheet(rnd, years)
    m_grid, m_exp = months_sheet(rnd, years[:4])
    p_grid, p_exp = periods_sheet(rnd, years)
    book = make_xlsx({"Contenido": sheet_xml([["Indice"]]), "Cuadro 5": sheet_xml(q_grid),
                      "ocup ramas mes": sheet_xml(m_grid), "Anexo A3": sheet_xml(p_grid)}, ["unused"])
    files = spark.createDataFrame(
        [(f"landing/b{i}/anexo-{i}.xlsx", book) for i in range(3)], "path string, content binary"
    ).repartition(rnd.randint(1, 4))
    specs = spark.createDataFrame([
        (1, "quarters_across", "Cuadro 5", "AN112", "Otros edificios y estructuras", None, "Q", "s", "u", "Trimestral"),
        (2, "months_across", "ocup ramas mes", None, "Construcción", None, "M", "s", "u", "Mensual"),
        (3, "periods_down", "Anexo A3", None, None, 3, "P", "s", "u", "Trimestral"),
    ], SPEC_SCHEMA)
    rows = WB.sheet_rows_of(WB.decode_workbooks(files))
    built = X.build_indicators(X.spec_rows(rows, specs), specs)
    got = {}
    for r in built.collect():
        got.setdefault((r["indicator"], r["path"]), set()).add((r["date"], r["value"]))
    for i in range(3):
        path = f"landing/b{i}/anexo-{i}.xlsx"
        assert got[("Q", path)] == q_exp
        assert got[("M", path)] == m_exp
        assert got[("P", path)] == p_exp
