"""Spec-driven extraction of time series from annex sheets.

A series spec names a sheet, a layout and where the series sits:

* ``quarters_across`` - years in the header row (merged, so written once per group),
  quarters I..IV in the row below, the series in the first block row whose code is
  ``row_code`` (preferring rows whose concept contains ``row_label``); a second block
  below repeats the header with another measure and is ignored.
* ``months_across`` - years in the header row, months Ene..Dic below, the series in the
  first row labelled ``row_label``.
* ``periods_down`` - years down column 1 (written on each first quarter), quarters in
  column 2, the series in column ``measure_pos``.

Operators taking ``rows`` expect the sheet rows already limited to the spec'd sheets
(:func:`spec_rows`).

Plan shape: the specs table is small configuration; its sheet names filter the sheet rows
at the Parquet scan.  A first pass over the sheets finds all row numbers (headers, extents,
markers, rows that may hold a series) with one aggregate that carries no cells; a second one
fetches just the header, period and value rows.  Both results are small and written once, so
that nothing reads the sheets again for them.  Only the fetched rows are exploded
to column positions, and the year fill runs inside each spec-sheet partition.  Years
written down the rows are filled in blocks, so one very long sheet spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.functions.periods import month_number, period_date, quarter_number
from annexa.functions.text import contains_ignore_case, is_numeric, strip, to_number
from annexa.operators.ranking import SMALL_TABLE, broadcast_if_small, materialized
from annexa.operators.sheets import (
    LAYOUTS,
    MONTHS_ACROSS,
    PERIODS_DOWN,
    QUARTERS_ACROSS,
    RULES,
    LayoutRules,
    cell,
    fill_down,
    header_test,
    marked_year,
)

EXTRACT_COLUMNS = (
    "spec_id", "path", "sheet", "position", "date", "value", "indicator", "source", "unit", "frequency",
)
META = ("indicator", "source", "unit", "frequency")
MARK = "year_mark"
SMALL_SPECS = 10_000


def spec_rows(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Sheet rows of the sheets some spec names."""
    return rows.join(broadcast_if_small(specs.select("sheet").distinct(), SMALL_SPECS), "sheet", "left_semi")


def sheet_targets(rows: DataFrame, specs: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """One row per spec and (path, sheet) it reads, with the sheet's header row for the spec's
    layout (null when none), its last row index and widest row, and the row numbers of block
    markers and of rows that may hold the series.

    One pass over the sheets: every test runs in the scan, and only row numbers are grouped.
    """
    # Specs are configuration: broadcast them after checking that they are few.
    few = broadcast_if_small(specs, SMALL_SPECS)
    is_q = F.col("layout") == QUARTERS_ACROSS
    sought = few.where(F.col("layout").isin(QUARTERS_ACROSS, MONTHS_ACROSS)).select(
        "sheet", F.when(is_q, F.col("row_code")).otherwise(F.col("row_label")).alias("__c0"),
        F.col("spec_id").alias("__spec"), F.col("row_label").alias("__text"))
    row = F.col("row_idx")
    tested = rows.select(
        "path", "sheet", "row_idx", F.size("cells").alias("__width"), strip(cell(0)).alias("__c0"), strip(cell(1)).alias("__c1"),
        *[F.when(header_test(lay, rules), row).alias(f"__h_{lay}") for lay in LAYOUTS])
    hit = F.struct(F.col("__spec").alias("spec"), row.alias("row"), contains_ignore_case("__c1", "__text").alias("named"))
    sheets = tested.join(F.broadcast(sought), ["sheet", "__c0"], "left").groupBy("path", "sheet").agg(
        F.max("row_idx").alias("last_row"),
        F.max("__width").alias("max_width"),
        *[F.min(f"__h_{lay}").alias(f"__h_{lay}") for lay in LAYOUTS],
        F.collect_set(F.when(F.col("__c0") == rules.block_marker, row)).alias("markers"),
        F.collect_set(F.when(F.col("__spec").isNotNull(), hit)).alias("__hits"),
    )
    header = F.coalesce(*[F.when(F.col("layout") == lay, F.col(f"__h_{lay}")) for lay in LAYOUTS])
    return sheets.join(few, "sheet").select(
        "spec_id", "layout", "path", "sheet", header.alias("header_row"), "last_row", "max_width",
        "row_code", "row_label", "measure_pos", *META, "markers",
        F.filter("__hits", lambda x: x["spec"] == F.col("spec_id")).alias("hits"),
    )


def locate_wide(rows: DataFrame, targets: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """For wide-layout targets with a header: header, period and value rows of each spec-sheet.

    Columns: the spec's keys and metadata, header_row, last_row, block_end (quarters),
    n_markers, value_row, match (``label``/``code``, null when no row qualifies), and the
    cells of the header, period and value rows.

    The targets know all row numbers; one more pass over the sheets fetches the two or three
    rows that each spec-sheet needs.
    """
    wide = targets.where(F.col("layout").isin(QUARTERS_ACROSS, MONTHS_ACROSS) & F.col("header_row").isNotNull())
    h, is_q = F.col("header_row"), F.col("layout") == QUARTERS_ACROSS
    markers = F.when(is_q, F.filter("markers", lambda r: r > h + 2))
    block_end = F.when(is_q, F.coalesce(F.array_min(markers), F.col("last_row") + 1))
    hits = F.filter("hits", lambda x: F.when(is_q, (x["row"] >= h + 2) & (x["row"] < F.col("block_end"))).otherwise(x["row"] > h + 1))

    def first(found: Column) -> Column:
        return F.array_min(F.transform(found, lambda x: x["row"]))

    named = F.when(is_q, first(F.filter("hits", lambda x: x["named"])))
    value_row = F.coalesce(named, first(F.col("hits")))
    match = F.when(value_row.isNotNull(), F.when(is_q & named.isNull(), F.lit("code")).otherwise(F.lit("label")))
    keys = ["spec_id", "layout", "path", "sheet", "header_row", "last_row", "row_code", "row_label", *META]
    found = (wide.withColumn("block_end", block_end).withColumn("hits", hits)
             .select(*keys, "block_end", F.coalesce(F.size(markers), F.lit(0)).cast("long").alias("n_markers"),
                     value_row.alias("value_row"), match.alias("match")))
    wanted = found.select(
        "spec_id",
        "path",
        "sheet",
        F.explode(
            F.array(
                F.struct(F.lit("header").alias("role"), F.col("header_row").alias("row_idx")),
                F.struct(F.lit("period").alias("role"), (F.col("header_row") + 1).alias("row_idx")),
                F.struct(F.lit("value").alias("role"), F.col("value_row").alias("row_idx")),
            )
        ).alias("__pick"),
    ).select("spec_id", "path", "sheet", "__pick.role", "__pick.row_idx").where(F.col("row_idx").isNotNull())
    fetched = (
        rows.select("path", "sheet", "row_idx", "cells")
        .join(broadcast_if_small(wanted, SMALL_TABLE), ["path", "sheet", "row_idx"])
        .groupBy("spec_id", "path", "sheet")
        .agg(
            *[
                F.first(F.when(F.col("role") == role, F.col("cells")), ignorenulls=True).alias(f"{role}_cells")
                for role in ("header", "period", "value")
            ]
        )
    )
    return found.join(fetched, ["spec_id", "path", "sheet"], "left")


def header_positions(df: DataFrame, keys: list[str], rules: LayoutRules = RULES) -> DataFrame:
    """Explode a header row and the period row below it into one row per column position.

    Positions start after the label columns (2 for quarters, 1 for months) and run to the
    last position present in either row.  ``year`` is the integer part of the year label,
    or the last numeric label to its left (merged year cells are written once per group);
    ``year_mark`` what the label that gave it adds, such as ``p``;
    ``period`` is the quarter or month number of the period label; ``date`` the period's
    quarter end or month start.  The year fill is a window inside each key, whose rows
    are the columns of one sheet row.
    """
    is_q = F.col("layout") == QUARTERS_ACROSS
    start = F.when(is_q, F.lit(2)).otherwise(F.lit(1))
    width = F.greatest(F.coalesce(F.size("header_cells"), F.lit(0)), F.coalesce(F.size("period_cells"), F.lit(0)))
    positions = F.when(width > start, F.sequence(start, width - 1))
    exploded = df.select("*", F.explode(positions).alias("position"))
    year_label = F.get(F.col("header_cells"), F.col("position"))
    period_label = F.get(F.col("period_cells"), F.col("position"))
    carried = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    period = F.when(is_q, quarter_number(period_label)).otherwise(month_number(period_label))
    labelled = exploded.select(
        "*",
        year_label.alias("year_label"),
        period_label.alias("period_label"),
        marked_year(year_label, rules).alias("marked"),
        period.alias("period"),
    )
    with_year = labelled.withColumn("marked", F.last("marked", ignorenulls=True).over(carried)).select(
        "*", "marked.year", F.col("marked.mark").alias("year_mark"))
    return with_year.withColumn("date", period_date(F.col("layout"), F.col("year"), F.col("period")))


def _spec_positions(located: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    found = located.where(F.col("match").isNotNull())
    keyed = header_positions(found, ["spec_id", "path", "sheet"], rules)
    return keyed.withColumn("value", to_number(F.get(F.col("value_cells"), F.col("position"))))


def extract_quarterly_wide(located: DataFrame, rules: LayoutRules = RULES, more: Sequence[str] = ()) -> DataFrame:
    """Quarterly series from quarters-across sheets: one row per kept column position, with the
    columns of ``header_positions`` that ``more`` names.

    Positions need a year, a quarter and a numeric value; when a (year, quarter) repeats
    (a provisional year label inherits the previous year) the leftmost position wins.
    """
    rows = _spec_positions(located.where(F.col("layout") == QUARTERS_ACROSS), rules).where(
        F.col("year").isNotNull() & F.col("period").isNotNull() & F.col("value").isNotNull()
    )
    first = Window.partitionBy("spec_id", "path", "sheet", "year", "period").orderBy("position")
    kept = rows.withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") == 1)
    return kept.select(*EXTRACT_COLUMNS, *more)


def extract_monthly_wide(located: DataFrame, rules: LayoutRules = RULES, more: Sequence[str] = ()) -> DataFrame:
    """Monthly series from months-across sheets: one row per position with a year and a month,
    the value null when the cell is not a number; repeated dates are all kept."""
    rows = _spec_positions(located.where(F.col("layout") == MONTHS_ACROSS), rules).where(
        F.col("year").isNotNull() & F.col("period").isNotNull()
    )
    return rows.select(*EXTRACT_COLUMNS, *more)


def long_targets(targets: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """Periods-down spec-sheets that have a header and are wide enough to hold the measures."""
    return targets.where(
        (F.col("layout") == PERIODS_DOWN)
        & F.col("header_row").isNotNull()
        & (F.col("max_width") >= rules.min_periods_down_width)
    )


def extract_quarterly_long(rows: DataFrame, targets: DataFrame, rules: LayoutRules = RULES,
                           more: Sequence[str] = ()) -> DataFrame:
    """Quarterly series from periods-down sheets: per spec, one row per data row with a year
    and a quarter, the value taken from column ``measure_pos`` (null when not a number).

    Years are written on each first quarter only, so they are filled down the data rows
    (rows without a quarter still pass their year on).
    """
    wanted = long_targets(targets, rules)
    sheets = wanted.select("path", "sheet", "header_row").distinct()
    data = (
        rows.join(sheets, ["path", "sheet"])
        .where(F.col("row_idx") >= F.col("header_row") + 2)
        .select("path", "sheet", "row_idx", "cells")
        .distinct()
        .withColumn("marked", marked_year(cell(1), rules))
    )
    filled = fill_down(data, ["path", "sheet"], "row_idx", "marked", "carried").select(
        "*", "carried.year", F.col("carried.mark").alias(MARK))
    periods = filled.withColumn("quarter", quarter_number(cell(2))).where(
        F.col("year").isNotNull() & F.col("quarter").isNotNull()
    )
    per_spec = periods.join(wanted.select("spec_id", "path", "sheet", "measure_pos", *META), ["path", "sheet"])
    return per_spec.select(
        "spec_id",
        "path",
        "sheet",
        F.col("row_idx").alias("position"),
        period_date(F.lit(PERIODS_DOWN), F.col("year"), F.col("quarter")).alias("date"),
        to_number(F.get(F.col("cells"), F.col("measure_pos"))).alias("value"),
        *META,
        *more,
    )


def layout_check(targets: DataFrame, located: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """Status of every spec-sheet: ok, header_not_found, row_not_found or too_narrow."""
    found = located.select("spec_id", "path", "sheet", "match")
    joined = targets.join(found, ["spec_id", "path", "sheet"], "left")
    lay = F.col("layout")
    status = (
        F.when(F.col("header_row").isNull(), F.lit("header_not_found"))
        .when(lay.isin(QUARTERS_ACROSS, MONTHS_ACROSS) & F.col("match").isNull(), F.lit("row_not_found"))
        .when((lay == PERIODS_DOWN) & (F.col("max_width") < rules.min_periods_down_width), F.lit("too_narrow"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("spec_id", "path", "sheet", "layout", status.alias("status"))


def series_row_matches(located: DataFrame) -> DataFrame:
    """Which row supplies each wide spec-sheet's values, and whether by label or by code only."""
    return located.where(F.col("match").isNotNull()).select(
        "spec_id", "path", "sheet", "header_row", "value_row", "match"
    )


def header_cells_per_sheet(located: DataFrame) -> DataFrame:
    """Header and period rows of each wide (path, sheet, layout), whatever the spec."""
    return located.groupBy("path", "sheet", "layout").agg(
        F.first("header_cells").alias("header_cells"), F.first("period_cells").alias("period_cells")
    )


def period_columns(located: DataFrame) -> DataFrame:
    """Every header column of the spec'd wide sheets with its carried year and period."""
    cols = header_positions(header_cells_per_sheet(located), ["path", "sheet", "layout"])
    return cols.select(
        "path", "sheet", "layout", "position", "year_label", "period_label", "year", "period", "date"
    )


def year_label_anomalies(located: DataFrame) -> DataFrame:
    """Non-numeric year header cells (such as 2024p) and the year extraction gives them."""
    cols = header_positions(header_cells_per_sheet(located), ["path", "sheet", "layout"])
    return cols.where(F.col("year_label").isNotNull() & ~is_numeric("year_label")).select(
        "path",
        "sheet",
        "layout",
        F.col("position").alias("col_idx"),
        F.col("year_label").alias("label"),
        F.col("year").alias("inherited_year"),
    )


def block_bounds(rows: DataFrame, located: DataFrame) -> DataFrame:
    """For quarters-across sheets: header row, first block's start and end, its rows and markers."""
    bounds = (
        located.where(F.col("layout") == QUARTERS_ACROSS)
        .select("path", "sheet", "header_row", "block_end", "n_markers")
        .distinct()
    )
    block = (
        rows.select("path", "sheet", "row_idx")
        .join(bounds, ["path", "sheet"])
        .where((F.col("row_idx") >= F.col("header_row") + 2) & (F.col("row_idx") < F.col("block_end")))
        .groupBy("path", "sheet")
        .agg(F.count_distinct("row_idx").alias("n_block_rows"))
    )
    return bounds.join(block, ["path", "sheet"], "left").select(
        "path",
        "sheet",
        "header_row",
        (F.col("header_row") + 2).alias("block_start"),
        "block_end",
        F.coalesce(F.col("n_block_rows"), F.lit(0)).cast("long").alias("n_block_rows"),
        F.col("n_markers").cast("long"),
    )


def header_layout_drift(targets: DataFrame) -> DataFrame:
    """Per spec'd (sheet, layout): the distinct header positions across workbooks."""
    per_path = targets.select("sheet", "layout", "path", "header_row").distinct()
    return per_path.groupBy("sheet", "layout", "header_row").agg(
        F.count(F.lit(1)).alias("n_paths"), F.min("path").alias("first_path")
    )


BUILD_COLUMNS = (
    "date", "value", "indicator", "source", "unit", "frequency", "spec_id", "path", "sheet", "position",
)


def build_indicators(rows: DataFrame, specs: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """The tidy indicator table from every spec'd sheet, with lineage.

    Runs the three layout extractors, appends their rows (repeats kept), strips indicator
    names and drops null values.  Sheets failing the layout check contribute nothing.
    """
    targets = materialized(sheet_targets(rows, specs, rules))
    return build_from(rows, targets, materialized(locate_wide(rows, targets, rules)), rules)


def build_from(rows: DataFrame, targets: DataFrame, located: DataFrame, rules: LayoutRules = RULES,
               more: Sequence[str] = ()) -> DataFrame:
    """The tidy build from already computed targets and located rows (see build_indicators); with
    ``more=["year_mark"]`` also what marks each row's year."""
    parts = [
        extract_quarterly_wide(located, rules, more),
        extract_monthly_wide(located, rules, more),
        extract_quarterly_long(rows, targets, rules, more),
    ]
    combined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return combined.withColumn("indicator", strip("indicator")).where(F.col("value").isNotNull()).select(
        *BUILD_COLUMNS, *more
    )


def extraction_summary(specs: DataFrame, targets: DataFrame, checks: DataFrame, built: DataFrame) -> DataFrame:
    """Per spec (also those matching no sheet): sheets read, passing and failing, rows built, dates."""
    sheets = checks.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("n_sheets"), F.count_if(F.col("status") == "ok").alias("n_ok")
    )
    rows = built.groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    out = specs.select("spec_id", "indicator").join(sheets, "spec_id", "left").join(rows, "spec_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "spec_id",
        "indicator",
        zero("n_sheets").alias("n_sheets"),
        zero("n_ok").alias("n_ok"),
        (zero("n_sheets") - zero("n_ok")).alias("n_failed"),
        zero("n_rows").alias("n_rows"),
        zero("n_dates").alias("n_dates"),
        "min_date",
        "max_date",
    )


def release_conflicts(built: DataFrame) -> DataFrame:
    """Built (date, indicator) periods reported by several workbooks with different values."""
    return (
        built.groupBy("date", "indicator")
        .agg(
            F.count_distinct("path").alias("n_paths"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where((F.col("n_paths") >= 2) & (F.col("n_values") >= 2))
    )


def year_label_variants(located: DataFrame) -> DataFrame:
    """Columns of the spec'd wide sheets whose period date depends on how year labels are
    read: the strict reading (a non-numeric label such as ``2024p`` takes the previous
    year) against reading the label's leading four digits.  One row per spec-sheet
    column whose two dates differ: spec_id, path, sheet, layout, position, year_label,
    strict_date, leading_digits_date.
    """
    keys = ["spec_id", "path", "sheet"]
    found = located.where(F.col("match").isNotNull())
    strict = header_positions(found, keys, RULES).select(
        *keys, "layout", "position", "year_label", F.col("date").alias("strict_date")
    )
    digits = header_positions(found, keys, LayoutRules(year_labels="leading_digits")).select(
        *keys, "position", F.col("date").alias("leading_digits_date")
    )
    both = strict.join(digits, [*keys, "position"])
    return both.where(~F.col("strict_date").eqNullSafe(F.col("leading_digits_date")))


def layout_repair_hints(rows: DataFrame, targets: DataFrame, located: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """For every spec-sheet without its header or its row: the row that comes closest to it.

    ``distance`` counts the letters to change, case and outer white space aside.  For a header all
    rows of the sheet with a number where the first year stands are compared; for a series the
    rows of its block that have a label.  Ties go to the first row.  Only failing sheets are read."""
    searched = located.select("spec_id", "path", "sheet", "block_end")
    failed = (layout_check(targets, located, rules).where(F.col("status").isin("header_not_found", "row_not_found"))
              .join(targets.select("spec_id", "path", "sheet", "header_row", "row_label"), ["spec_id", "path", "sheet"])
              .join(searched, ["spec_id", "path", "sheet"], "left"))

    def off(i: int, text: Column | str) -> Column:
        wanted = F.lit(text) if isinstance(text, str) else text
        return F.levenshtein(F.lower(F.coalesce(strip(cell(i)), F.lit(""))), F.lower(F.coalesce(strip(wanted), F.lit(""))))

    lay, row = F.col("layout"), F.col("row_idx")
    header = (F.when((lay == QUARTERS_ACROSS) & is_numeric(cell(2)), off(0, rules.block_marker) + off(1, rules.concept_label))
              .when((lay == MONTHS_ACROSS) & is_numeric(cell(1)), off(0, rules.concept_label))
              .when(lay == PERIODS_DOWN, off(1, rules.year_label) + off(2, rules.quarter_label)))
    below = row >= F.col("header_row") + 2
    label = (F.when((lay == QUARTERS_ACROSS) & below & (row < F.col("block_end")) & (strip(cell(1)) != ""), off(1, F.col("row_label")))
             .when((lay == MONTHS_ACROSS) & below & (strip(cell(0)) != ""), off(0, F.col("row_label"))))
    distance = F.when(F.col("status") == "header_not_found", header).otherwise(label)
    near = (rows.select("path", "sheet", "row_idx", "cells").join(broadcast_if_small(failed, SMALL_TABLE), ["path", "sheet"])
            .withColumn("distance", distance).where(F.col("distance").isNotNull()))
    best = near.groupBy("spec_id", "path", "sheet", "status").agg(F.min(F.struct("distance", "row_idx", "cells")).alias("best"))
    return best.select("spec_id", "path", "sheet", "status", "best.row_idx", "best.distance", "best.cells")
