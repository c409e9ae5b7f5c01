"""Locating tables inside decoded workbook sheets.

Input is the sheet-row table ``(path, sheet, row_idx, cells)``: one row per spreadsheet
row, ``cells`` holding the cell texts by 0-based column with null for blanks.  A sheet is
keyed by ``(path, sheet)``.  Exact copies of a row (same key) may appear; operators that
count rows count each key once, the others are insensitive to copies.

Plans are built so that the full sheet-row table is shuffled as little as possible:
header detection filters candidate rows before grouping, and extraction reads only the
sheets some spec names (a filter that reaches the Parquet scan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.functions.text import integer_part, is_numeric, strip
from annexa.operators.ranking import SMALL_TABLE, broadcast_if_small, materialized

SHEET_KEY = ("path", "sheet")

QUARTERS_ACROSS = "quarters_across"
MONTHS_ACROSS = "months_across"
PERIODS_DOWN = "periods_down"
LAYOUTS = (QUARTERS_ACROSS, MONTHS_ACROSS, PERIODS_DOWN)


@dataclass(frozen=True)
class LayoutRules:
    """Marker texts and limits of the three annex layouts (defaults: the published annexes)."""

    # Column-0 text of the quarters-across header; also marks the start of the next block.
    block_marker: str = "Clasificación Cuentas Nacionales"
    concept_label: str = "Concepto"
    year_label: str = "Año"
    quarter_label: str = "Trimestre"
    # The quarters-across header must sit above this row.
    header_search_rows: int = 80
    # Periods-down sheets need at least this many columns in their widest row.
    min_periods_down_width: int = 9
    # How a year label that is not a plain number (2024p, 2023pr) is read: "strict" takes
    # the previous year (merged-cell fill), "leading_digits" reads its first four digits.
    year_labels: str = "strict"


RULES = LayoutRules()


def year_of_label(label: Column, rules: LayoutRules = RULES) -> Column:
    """The year a header label states: its integer part when numeric; with
    ``year_labels="leading_digits"`` also the first four digits of labels like ``2024p``."""
    numeric = integer_part(label)
    if rules.year_labels == "strict":
        return numeric
    if rules.year_labels != "leading_digits":
        raise ValueError(f"unknown year_labels {rules.year_labels!r}")
    digits = F.regexp_extract(strip(label), MARKED_YEAR, 1)
    return F.coalesce(numeric, F.when(digits != "", digits.cast("int")))


# Four digits and what marks the year: 2024p is provisional, 2023pr preliminary.
MARKED_YEAR = r"(?s)^([0-9]{4})(?![0-9])(.*)$"


def marked_year(label: Column, rules: LayoutRules = RULES) -> Column:
    """The year that a label states together with its mark, null for a plain number; null without a year."""
    year = year_of_label(label, rules)
    mark = F.when(~is_numeric(label), strip(F.regexp_extract(strip(label), MARKED_YEAR, 2)))
    return F.when(year.isNotNull(), F.struct(year.alias("year"), mark.alias("mark")))


def cell(i: int) -> Column:
    """Cell ``i`` of the row, null when the row is shorter."""
    return F.get(F.col("cells"), i)


def header_test(layout: str, rules: LayoutRules = RULES) -> Column:
    """The header-row predicate of a layout, compared exactly after stripping."""
    c0, c1, c2 = strip(cell(0)), strip(cell(1)), strip(cell(2))
    if layout == QUARTERS_ACROSS:
        test = (
            (c0 == rules.block_marker)
            & (c1 == rules.concept_label)
            & is_numeric(cell(2))
            & (F.col("row_idx") < rules.header_search_rows)
        )
    elif layout == MONTHS_ACROSS:
        test = (c0 == rules.concept_label) & is_numeric(cell(1))
    elif layout == PERIODS_DOWN:
        test = (c1 == rules.year_label) & (c2 == rules.quarter_label)
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return F.coalesce(test, F.lit(False))


def name_columns(rows: DataFrame, positions: dict[str, int], keep=("path", "sheet", "row_idx")) -> DataFrame:
    """Cells taken by 0-based position and named, e.g. ``{"year": 1, "quarter": 2}``."""
    return rows.select(*keep, *[cell(i).alias(name) for name, i in positions.items()])


def header_rows(rows: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """Per sheet and layout: the first row passing the layout's header test and how many pass.

    Only rows passing some test are deduplicated and grouped, so the shuffle carries a
    few rows per sheet instead of the whole table.
    """
    flags = [header_test(lay, rules).alias(lay) for lay in LAYOUTS]
    passing = (
        rows.select("path", "sheet", "row_idx", *flags)
        .where(" OR ".join(LAYOUTS))
        .distinct()
    )
    per_layout = passing.select(
        "path",
        "sheet",
        "row_idx",
        F.explode(F.filter(F.array(*[F.when(F.col(lay), F.lit(lay)) for lay in LAYOUTS]), lambda x: x.isNotNull())).alias(
            "layout"
        ),
    )
    return per_layout.groupBy("path", "sheet", "layout").agg(
        F.min("row_idx").alias("header_row"), F.count(F.lit(1)).alias("n_matches")
    )


def row_density(rows: DataFrame) -> DataFrame:
    """Cells and non-null cells of every distinct spreadsheet row.

    Rows are reduced to their counts in the scan, so removing copies shuffles no cells."""
    return rows.select(
        "path",
        "sheet",
        "row_idx",
        F.size("cells").alias("n_cells"),
        F.size(F.array_compact("cells")).alias("n_nonnull"),
    ).distinct()


def sheet_preview(rows: DataFrame, max_rows: int = 120, min_cells: int = 3, show: int = 25,
                  width: int = 12) -> DataFrame:
    """Per sheet, the first ``show`` of its first ``max_rows`` rows holding at least
    ``min_cells`` non-null cells, cut to ``width`` columns.

    After the filters each sheet has at most ``max_rows`` rows, so the ranking window's
    partitions are small whatever the sheet's size.
    """
    dense = (
        rows.where(F.col("row_idx") < max_rows)
        .withColumn("n_nonnull", F.size(F.array_compact("cells")))
        .where(F.col("n_nonnull") >= min_cells)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("row_idx"))
    return (
        dense.withColumn("preview_rank", rank)
        .where(F.col("preview_rank") <= show)
        .select("path", "sheet", "row_idx", "n_nonnull", F.slice("cells", 1, width).alias("head"), "preview_rank")
    )


def sheet_shape_profile(rows: DataFrame) -> DataFrame:
    """Size and density of every sheet: rows, last row, width, blank and dense rows, numeric cells."""
    per_row = rows.select(
        "path",
        "sheet",
        "row_idx",
        F.size("cells").alias("width"),
        F.size(F.array_compact("cells")).alias("nonnull"),
        F.size(F.filter("cells", lambda x: is_numeric(x))).alias("numeric"),
    ).distinct()
    return per_row.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("row_idx").alias("last_row"),
        F.max("width").alias("max_width"),
        F.count_if(F.col("nonnull") == 0).alias("blank_rows"),
        F.count_if(F.col("nonnull") >= 3).alias("dense_rows"),
        F.sum("nonnull").cast("long").alias("nonnull_cells"),
        F.sum("numeric").cast("long").alias("numeric_cells"),
    )


def repeated_sheet_rows(rows: DataFrame) -> DataFrame:
    """Row keys present more than once, with their number of copies and whether all are equal.

    Repeated keys are found first, from row numbers alone.  Only their rows are then compared,
    through the cells serialised as JSON (which keeps order, length and nulls): copies are all
    equal exactly when the smallest and largest texts agree.
    """
    key = ["path", "sheet", "row_idx"]
    repeated = materialized(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1))
    text = F.coalesce(F.to_json(F.col("cells")), F.lit("<null>"))
    return (
        rows.join(broadcast_if_small(repeated, SMALL_TABLE), key)
        .groupBy(*key, "n_copies")
        .agg(F.min(text).alias("__lo"), F.max(text).alias("__hi"))
        .select(*key, "n_copies", (F.col("__lo") == F.col("__hi")).alias("identical"))
    )


def cell_text_vocabulary(rows: DataFrame) -> DataFrame:
    """Frequency of every non-numeric, non-empty stripped cell text across all sheets.

    Numbers, most of all cells, are dropped in the scan, before copies of rows are removed.
    Texts are first counted per sheet (map-side combined), so a text repeated across a
    large sheet costs one row per sheet in the final grouping.
    """
    words = F.filter("cells", lambda x: x.isNotNull() & ~is_numeric(x))
    kept = rows.select("path", "sheet", "row_idx", words.alias("words")).where(F.size("words") > 0).distinct()
    tokens = kept.select("path", "sheet", F.explode("words").alias("raw")).select(
        "path", "sheet", "raw", strip("raw").alias("token")).where(F.col("token") != "")
    per_sheet = tokens.groupBy("token", "path", "sheet").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("raw") != F.col("token")).alias("padded")
    )
    return per_sheet.groupBy("token").agg(
        F.sum("n").cast("long").alias("n_cells"),
        F.count(F.lit(1)).cast("long").alias("n_sheets"),
        F.sum("padded").cast("long").alias("n_padded"),
    )


def fill_down(df: DataFrame, keys: list[str], order: str, value: str, out: str,
              block: int = 1 << 16) -> DataFrame:
    """Carry the last non-null ``value`` forward in ``order`` within each ``keys`` group.

    The order range is cut into blocks of ``block`` positions: the fill runs per block
    (so one very long group spreads over many tasks), and each block then takes the last
    value of the blocks before it from a small per-block table.
    """
    blk = F.floor(F.col(order) / block).cast("long")
    upto_here = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("__blk", blk).withColumn("__local", F.last(value, ignorenulls=True).over(upto_here))
    ends = local.groupBy(*keys, "__blk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("__end")
    )
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.withColumn("__carry", F.last("__end", ignorenulls=True).over(before)).drop("__end")
    return (
        local.join(carry, [*keys, "__blk"], "left")
        .withColumn(out, F.coalesce(F.col("__local"), F.col("__carry")))
        .drop("__blk", "__local", "__carry")
    )


def header_candidates(rows: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """Every row passing a layout's header test, not only the first, with the block it opens.

    One row per (path, sheet, layout, row_idx) passing the test: candidate, its 1-based
    order among the sheet's candidates for that layout; block_end, the next candidate's
    row_idx or the sheet's last row_idx + 1.  Candidates are few per sheet, so the window
    over them is small; the sheet extents come from a map-side combined aggregate.
    """
    flags = [header_test(lay, rules).alias(lay) for lay in LAYOUTS]
    passing = (
        rows.select("path", "sheet", "row_idx", *flags)
        .where(" OR ".join(LAYOUTS))
        .distinct()
    )
    per_layout = passing.select(
        "path", "sheet", "row_idx",
        F.explode(F.filter(F.array(*[F.when(F.col(lay), F.lit(lay)) for lay in LAYOUTS]), lambda x: x.isNotNull()))
        .alias("layout"),
    )
    extents = rows.groupBy(*SHEET_KEY).agg(F.max("row_idx").alias("__last"))
    order = Window.partitionBy("path", "sheet", "layout").orderBy("row_idx")
    ranked = per_layout.withColumn("candidate", F.row_number().over(order)).withColumn(
        "__next", F.lead("row_idx").over(order)
    )
    return ranked.join(extents, list(SHEET_KEY)).select(
        "path", "sheet", "layout", "row_idx", "candidate",
        F.coalesce(F.col("__next"), F.col("__last") + 1).alias("block_end"),
    )
