"""Empty inputs: every audit and the build still answer, with zeros and null dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from annexa.operators import extract as X
from annexa.operators import quality as Q
from annexa.operators import summaries as S
from annexa.sources import tables


def test_audits_of_an_empty_table(spark, sf001):
    empty = tables.observations(spark, sf001).where(F.lit(False))
    report = Q.quality_report(empty).collect()
    assert [tuple(r) for r in report] == [(0, 0, 0, 0, None, None, 0)]
    assert Q.duplicate_rows(empty).count() == 0
    assert Q.duplicates_by_indicator(empty).count() == 0
    assert {r["key_set"]: r["surplus"] for r in Q.surplus_duplicates(empty).collect()} == {
        "date,indicator": 0, "date,value,indicator,source,unit,frequency": 0}
    assert {r["n_null"] for r in Q.null_counts(empty).collect()} == {0}
    assert S.describe_values(empty).collect()[0]["count"] == 0
    assert S.distinct_indicators(empty).count() == 0
    assert Q.series_gaps(empty).count() == 0
    lines = [r["line"] for r in Q.report_lines(Q.quality_report(empty)).orderBy("line_no").collect()]
    assert lines[4:6] == ["min_date: NaT", "max_date: NaT"]


def test_build_of_no_matching_sheets(spark, sf001):
    rows = tables.sheet_rows(spark, sf001).where(F.col("sheet") == "no such sheet")
    specs = tables.series_specs(spark, sf001)
    built = X.build_indicators(X.spec_rows(rows, specs), specs)
    assert built.count() == 0
    report = Q.quality_report(built).collect()[0]
    assert report["rows"] == 0 and report["min_date"] is None


def test_single_value_statistics(spark):
    one = spark.createDataFrame([(dt.date(2020, 3, 31), 5.0, "X")], "date date, value double, indicator string")
    d = S.describe_values(one).collect()[0]
    assert (d["count"], d["std"], d["q25"], d["q50"], d["q75"]) == (1, None, 5.0, 5.0, 5.0)
