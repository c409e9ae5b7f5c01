"""Hand-derived cases: small sheets in each layout, with their variants, and a dirty tidy table.

All cell values here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annexa.operators import extract as X
from annexa.operators import quality as Q
from annexa.operators import summaries as S
from annexa.operators import tidy as TD
from annexa.plans.sheets import spec_sheets

SHEET_SCHEMA = "path string, sheet string, row_idx int, cells array<string>"
SPEC_SCHEMA = (
    "spec_id int, layout string, sheet string, row_code string, row_label string, measure_pos int, "
    "indicator string, source string, unit string, frequency string"
)

G1 = [
    ["Cuadro 5"],
    ["Clasificación Cuentas Nacionales", "Concepto", "Serie"],
    [" Clasificación Cuentas Nacionales ", "Concepto", "2022", None, None, None, "2023", None, None, None,
     "2024p", None],
    [None, None, "I", "II", "III", "IV", "I", "II", "III", " IV ", "I", "II"],
    ["AN111", "Vivienda", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10"],
    ["AN112", "Subtotal", "91", "92", "93", "94", "95", "96", "97", "98", "99", "100"],
    ["AN112", "OTROS EDIFICIOS Y ESTRUCTURAS", "10", "11", "-", "13", "20", None, "22", "23", "30", "31"],
    [],
    ["Clasificación Cuentas Nacionales", "Concepto", "2022"],
    [None, None, "I"],
    ["AN112", "Otros edificios y estructuras", "0.5"],
]

G2 = [
    ["Concepto", "Total nacional"],
    ["Concepto", "2015", None, None, "2016", None, None],
    [None, "Nov", "Dic", "Promedio", "Ene", "feb", "Mar"],
    ["Ocupados", "9000", "9100", "9050", "9200", "9300", "9400"],
    [None, "1", "1", "1", "1", "1", "1"],
    ["Construcción ", "1400.5", "1410", "1405.25", "n.d.", "1430", "1440"],
    ["Construcción", "7", "7", "7", "7", "7", "7"],
]

G3 = [
    [None, "Anexo A3"],
    [None, "Año", "Trimestre", "Total IIOC"],
    [None, None, None, None, "4001", "4002", "4003", "4004", "4008"],
    [None, None, "IV", "1", "1", "1", "1", "1", "1"],
    [None, "1999", "I", "100", "101", "102", "103", "104", "108", "999"],
    [None, None, "II", "110", "111", "-", "113", "114", "118"],
    [None, "2000", "Total", "5", "5", "5", "5", "5", "5"],
    [None, None, "I", "120", "121", "122", "123", "124", "128"],
    [None, "Fuente: oficina de estadística"],
]

Q_SPEC = (1, "quarters_across", "Cuadro 5", "AN112", "Otros edificios y estructuras", None,
          "FBCF - Otros edificios", "Cuentas", "constantes", "Trimestral")
M_SPEC = (2, "months_across", "ocup ramas mes", None, "Construcción", None,
          "Ocupados - Construcción", "Encuesta", "Miles", "Mensual")
P_SPECS = [(10 + i, "periods_down", "Anexo A3", None, None, 3 + i, f"Obras {i}", "Obras", "Índice", "Trimestral")
           for i in range(6)]


def sheet(spark, grid, path="book.xlsx", name="Cuadro 5", copies=1):
    rows = [(path, name, i, cells) for i, cells in enumerate(grid)] * copies
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def specs_df(spark, specs):
    return spark.createDataFrame(specs, SPEC_SCHEMA)


def located(spark, grid, spec, name):
    s = spec_sheets(sheet(spark, grid, name=name), specs_df(spark, [spec]))
    return s


def dates_values(df):
    return sorted((r["date"].isoformat(), r["value"]) for r in df.collect())


def test_quarters_across_picks_labelled_row_and_leftmost_repeat(spark):
    s = located(spark, G1, Q_SPEC, "Cuadro 5")
    got = dates_values(X.extract_quarterly_wide(s.located))
    assert got == [
        ("2022-03-31", 10.0), ("2022-06-30", 11.0), ("2022-12-31", 13.0), ("2023-03-31", 20.0),
        ("2023-06-30", 31.0), ("2023-09-30", 22.0), ("2023-12-31", 23.0),
    ]
    match = X.series_row_matches(s.located).collect()[0]
    assert (match["header_row"], match["value_row"], match["match"]) == (2, 6, "label")


def test_quarters_across_falls_back_to_code_within_block(spark):
    grid = [list(r) for r in G1]
    grid[6][1] = "Otro"
    s = located(spark, grid, Q_SPEC, "Cuadro 5")
    got = X.extract_quarterly_wide(s.located).orderBy("date").collect()
    assert [r["value"] for r in got] == [91.0, 92.0, 93.0, 94.0, 95.0, 96.0, 97.0, 98.0]
    assert X.series_row_matches(s.located).collect()[0]["match"] == "code"


def test_quarters_across_missing_code_is_row_not_found(spark):
    grid = [list(r) for r in G1]
    grid[5][0] = grid[6][0] = "AN113"
    s = located(spark, grid, Q_SPEC, "Cuadro 5")
    assert [r["status"] for r in X.layout_check(s.targets, s.located).collect()] == ["row_not_found"]
    assert X.extract_quarterly_wide(s.located).count() == 0


@pytest.mark.parametrize("blank,status,rows", [(77, "ok", 7), (78, "header_not_found", 0)])
def test_quarters_across_header_search_depth(spark, blank, status, rows):
    s = located(spark, [[]] * blank + G1, Q_SPEC, "Cuadro 5")
    assert [r["status"] for r in X.layout_check(s.targets, s.located).collect()] == [status]
    assert X.extract_quarterly_wide(s.located).count() == rows


def test_block_bounds_stop_at_second_header(spark):
    s = located(spark, G1, Q_SPEC, "Cuadro 5")
    b = X.block_bounds(s.rows, s.located).collect()[0]
    assert (b["header_row"], b["block_start"], b["block_end"], b["n_block_rows"], b["n_markers"]) == (2, 4, 8, 4, 1)


def test_months_across_keeps_nulls_and_skips_non_months(spark):
    s = located(spark, G2, M_SPEC, "ocup ramas mes")
    got = dates_values(X.extract_monthly_wide(s.located))
    assert got == [("2015-11-01", 1400.5), ("2015-12-01", 1410.0), ("2016-01-01", None), ("2016-03-01", 1440.0)]


def test_year_label_anomalies_and_period_columns(spark):
    s = located(spark, G1, Q_SPEC, "Cuadro 5")
    anomalies = [(r["col_idx"], r["label"], r["inherited_year"]) for r in X.year_label_anomalies(s.located).collect()]
    assert anomalies == [(10, "2024p", 2023)]
    cols = {r["position"]: r for r in X.period_columns(s.located).collect()}
    assert sorted(cols) == list(range(2, 12))
    assert cols[9]["period"] == 4 and cols[9]["date"] == dt.date(2023, 12, 31)


def test_periods_down_fills_years_down_the_rows(spark):
    s = spec_sheets(sheet(spark, G3, name="Anexo A3"), specs_df(spark, P_SPECS))
    out = X.extract_quarterly_long(s.rows, s.targets)
    assert out.count() == 18
    assert sorted({r["date"].isoformat() for r in out.collect()}) == ["1999-03-31", "1999-06-30", "2000-03-31"]
    nulls = out.where(F.col("value").isNull()).collect()
    assert [(r["spec_id"], r["date"].isoformat()) for r in nulls] == [(12, "1999-06-30")]


def test_periods_down_too_narrow(spark):
    narrow = [row[:8] for row in G3]
    s = spec_sheets(sheet(spark, narrow, name="Anexo A3"), specs_df(spark, P_SPECS[:1]))
    assert [r["status"] for r in X.layout_check(s.targets, s.located).collect()] == ["too_narrow"]


def test_fill_down_spans_blocks(spark):
    rows = [("p", "s", i, (str(1990 + i // 7) if i % 7 == 0 else None)) for i in range(50)]
    df = spark.createDataFrame(rows, "path string, sheet string, row_idx int, y string").withColumn(
        "y", F.col("y").cast("int")
    )
    from annexa.operators.sheets import fill_down

    got = {r["row_idx"]: r["year"] for r in fill_down(df, ["path", "sheet"], "row_idx", "y", "year", block=4).collect()}
    assert got == {i: 1990 + i // 7 for i in range(50)}


def test_build_of_all_layouts_and_copies(spark):
    rows = (
        sheet(spark, G1, path="a.xlsx", name="Cuadro 5", copies=2)
        .unionByName(sheet(spark, G2, path="b.xlsx", name="ocup ramas mes"))
        .unionByName(sheet(spark, G3, path="c.xlsx", name="Anexo A3", copies=2))
    )
    specs = specs_df(spark, [Q_SPEC, M_SPEC] + P_SPECS)
    built = X.build_indicators(X.spec_rows(rows, specs), specs)
    report = Q.quality_report(built).collect()[0]
    assert report["rows"] == 27
    assert report["n_indicators"] == 8
    assert report["no_null_value"] == 0
    assert report["duplicate_date_indicator"] == 0
    assert (report["min_date"], report["max_date"]) == (dt.date(1999, 3, 31), dt.date(2023, 12, 31))


# -- dirty tidy table ---------------------------------------------------------------------

T1 = [
    (1, "2020-03-31", 1.0, "A"), (2, "2020-03-31", 1.0, "A"),
    (3, "2020-06-30", 2.0, "A"), (4, "2020-06-30", 3.0, "A"), (5, "2020-06-30", None, "A"),
    (6, "2021-03-31", 8.0, "A"),
    (7, "2020-01-01", 10.0, "B"), (8, "2020-01-01", float("nan"), "B"),
    (9, None, 20.0, "B"), (10, None, 30.0, "B"),
    (11, "2021-01-01", 0.125, "C"),
]


@pytest.fixture(scope="module")
def t1(spark):
    schema = T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("indicator", T.StringType()),
    ])
    df = spark.createDataFrame(T1, schema).withColumn("date", F.to_date("date"))
    return df.select(
        "line_no", "date", "value", "indicator", F.lit("src").alias("source"), F.lit("u").alias("unit"),
        F.lit("Trimestral").alias("frequency"), F.lit(dt.datetime(2024, 1, 1)).alias("loaded_at"),
    )


def test_quality_report(t1):
    r = Q.quality_report(t1).collect()[0].asDict()
    assert r == {
        "no_null_date": 2, "no_null_value": 2, "duplicate_date_indicator": 5, "n_indicators": 3,
        "min_date": dt.date(2020, 1, 1), "max_date": dt.date(2021, 3, 31), "rows": 11,
    }
    lines = [x["line"] for x in Q.report_lines(Q.quality_report(t1)).orderBy("line_no").collect()]
    assert lines[4] == "min_date: 2020-01-01 00:00:00"
    per = {x["indicator"]: x for x in Q.quality_by_indicator(t1).collect()}
    assert sum(x["rows"] for x in per.values()) == 11
    assert sum(x["duplicate_date_indicator"] for x in per.values()) == 5


def test_duplicates(t1):
    members = sorted(r["line_no"] for r in Q.duplicate_rows(t1).collect())
    assert members == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    by_ind = [(r["indicator"], r["n_rows"], r["rank"]) for r in Q.duplicates_by_indicator(t1).orderBy("rank").collect()]
    assert by_ind == [("A", 5, 1), ("B", 4, 2)]
    conflicts = [(r["date"], r["indicator"], r["n_unique_values"]) for r in Q.duplicate_conflicts(t1).collect()]
    assert conflicts == [(dt.date(2020, 6, 30), "A", 2)]
    surplus = {r["key_set"]: r["surplus"] for r in Q.surplus_duplicates(t1).collect()}
    assert surplus["date,indicator"] == 5
    assert surplus["date,value,indicator,source,unit,frequency"] == 1


def test_dashboard_summaries(t1):
    d = S.describe_values(t1).collect()[0]
    assert d["count"] == 9
    assert d["mean"] == pytest.approx(8.347222, rel=1e-6)
    assert d["std"] == pytest.approx(10.3195, rel=1e-4)
    assert (d["min"], d["q25"], d["q50"], d["q75"], d["max"]) == (0.125, 1.0, 3.0, 10.0, 30.0)
    catalog = [(r["idx"], r["indicator"], r["n_rows"]) for r in S.indicator_catalog(t1).orderBy("idx").collect()]
    assert catalog == [(1, "A", 6), (2, "B", 4), (3, "C", 1)]
    yearly = sorted((r["year"], r["indicator"], r["value"]) for r in S.yearly_mean(t1).collect())
    assert yearly == [(2020, "A", 1.75), (2020, "B", 10.0), (2021, "A", 8.0), (2021, "C", 0.125)]
    stats = [tuple(r) for r in S.indicator_stats(t1).orderBy("rank").collect()]
    assert stats == [("C", 0.12, None, 0.12, 0.12, 1, 1), ("A", 3.0, 2.92, 1.0, 8.0, 5, 2),
                     ("B", 20.0, 10.0, 10.0, 30.0, 3, 3)]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 1, 3, 2)], "value double")
    d = S.describe_values(df).collect()[0]
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 3.25)
    empty = S.describe_values(df.where("value > 10")).collect()[0]
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None


def test_round_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(S.round_half_even("x")).collect()]
    assert got == [1.01, 0.12, 2.5]


def test_dedupe_keeps_first_landing(t1):
    kept = sorted(r["line_no"] for r in TD.dedupe_first(t1).collect())
    assert kept == [1, 3, 6, 7, 9, 11]


def test_merge_is_order_free_and_idempotent(t1):
    later = t1.withColumn("loaded_at", F.lit(dt.datetime(2025, 1, 1))).withColumn("value", F.col("value") + 100)
    once = TD.merge_latest(TD.merge_latest(None, t1), later)
    other = TD.merge_latest(TD.merge_latest(None, later), t1)
    twice = TD.merge_latest(once, later)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(once) == rows(other) == rows(twice)
    assert all(r["loaded_at"] == dt.datetime(2025, 1, 1) for r in once.collect())


def test_strict_build_fails_before_writing(spark, tmp_path):
    import os

    from annexa.plans.sheets import LayoutError, run_build

    grid = [list(r) for r in G1]
    grid[5][0] = grid[6][0] = "AN113"
    out = str(tmp_path / "build")
    with pytest.raises(LayoutError):
        run_build(sheet(spark, grid, name="Cuadro 5"), specs_df(spark, [Q_SPEC]), out, strict=True)
    assert not os.path.exists(out)
    result = run_build(sheet(spark, G1, name="Cuadro 5"), specs_df(spark, [Q_SPEC]), out, strict=True)
    assert result.tidy.count() == 7 and result.failures.count() == 0
    assert spark.read.text(f"{out}/tidy_csv").count() == 8


def test_leading_digit_year_labels(spark):
    from annexa.operators.sheets import LayoutRules

    s = located(spark, G1, Q_SPEC, "Cuadro 5")
    got = dates_values(X.extract_quarterly_wide(s.located, LayoutRules(year_labels="leading_digits")))
    assert got == [
        ("2022-03-31", 10.0), ("2022-06-30", 11.0), ("2022-12-31", 13.0), ("2023-03-31", 20.0),
        ("2023-09-30", 22.0), ("2023-12-31", 23.0), ("2024-03-31", 30.0), ("2024-06-30", 31.0),
    ]


def test_build_reads_year_labels_by_its_rules(spark, tmp_path):
    from annexa.operators.sheets import LayoutRules
    from annexa.plans.sheets import run_build

    rules = LayoutRules(year_labels="leading_digits")
    result = run_build(sheet(spark, G1, name="Cuadro 5"), specs_df(spark, [Q_SPEC]), str(tmp_path / "build"), rules=rules)
    assert {"2024-03-31", "2024-06-30"} <= {str(r["date"]) for r in result.tidy.collect()}


def test_year_label_variants(spark):
    s = located(spark, G1, Q_SPEC, "Cuadro 5")
    got = sorted((r["position"], r["year_label"], r["strict_date"], r["leading_digits_date"])
                 for r in X.year_label_variants(s.located).collect())
    assert got == [(10, "2024p", dt.date(2023, 3, 31), dt.date(2024, 3, 31)),
                   (11, None, dt.date(2023, 6, 30), dt.date(2024, 6, 30))]


def test_header_candidates(spark):
    from annexa.operators.sheets import header_candidates

    got = sorted((r["layout"], r["row_idx"], r["candidate"], r["block_end"])
                 for r in header_candidates(sheet(spark, G1, name="Cuadro 5", copies=2)).collect())
    assert got == [("quarters_across", 2, 1, 8), ("quarters_across", 8, 2, 11)]
