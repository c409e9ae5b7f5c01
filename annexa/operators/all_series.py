"""Every table of every sheet as tidy rows, without a spec for each series.

A sheet may hold several tables, each below a header row of its own.  Every row must therefore
know the nearest header above it, the last section title and, where years run down the rows, the
last year.  Sheets are cut into blocks of rows, so a long one spreads over many tasks.  Titles and
years are carried down: one pass sums up what each block hands on, a window inside the block does
the rest.  Tables are joined to the rows of the blocks they reach into.  Rows are shuffled once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.functions.periods import period_date, quarter_number
from annexa.functions.text import strip, to_number
from annexa.operators.extract import header_positions
from annexa.operators.ranking import SMALL_TABLE, broadcast_if_small, materialized
from annexa.operators.sheets import (
    LAYOUTS,
    MONTHS_ACROSS,
    PERIODS_DOWN,
    QUARTERS_ACROSS,
    RULES,
    LayoutRules,
    cell,
    header_test,
    year_of_label,
)

BLOCK_ROWS = 4096
# Rows that one task sorts; longer inputs are dealt over more tasks than the session's setting.
TASK_ROWS = 100_000
BLOCK = ("path", "sheet", "block")
# What a row takes from the rows above: the last title and the last year.
CARRIED = ("title", "years")


def marks(rows: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """``rows`` with what rows below take from them: the tables they open, their title and year."""
    anywhere = replace(rules, header_search_rows=2 ** 31 - 1)
    filled = F.array_compact("cells")
    year = year_of_label(cell(1), rules)
    layouts = F.array_compact(F.array(*[F.when(header_test(layout, anywhere), F.lit(layout)) for layout in LAYOUTS]))
    return rows.select(
        "path", "sheet", "row_idx", "cells", "block",
        F.when(F.size(layouts) > 0, F.struct("row_idx", layouts.alias("layouts"), "cells")).alias("opens"),
        F.when(F.size(filled) == 1, F.struct("row_idx", strip(F.get(filled, F.lit(0))).alias("text"))).alias("title"),
        F.when(year.isNotNull(), F.struct("row_idx", year.alias("year"))).alias("years"))


def headers(rows: DataFrame, blocks: DataFrame, rules: LayoutRules = RULES) -> DataFrame:
    """path, sheet, layout, header_row, next_header, dates and labels of every header row: the date
    of each column in the wide layouts, the column names where periods run down."""
    opened = blocks.select("path", "sheet", F.explode("headers").alias("h")).select(
        "path", "sheet", F.explode("h.layouts").alias("layout"), F.col("h.row_idx").alias("header_row"), F.col("h.cells").alias("header_cells"))
    in_layout = Window.partitionBy("path", "sheet", "layout").orderBy("header_row")
    found = opened.withColumn("next_header", F.lead("header_row").over(in_layout))
    # Header rows are few: where they can be broadcast, the sheets' rows stay where they are.
    wanted = found.select("path", "sheet", (F.col("header_row") + 1).alias("row_idx")).distinct()
    below = (rows.select("path", "sheet", "row_idx", "cells").join(broadcast_if_small(wanted, SMALL_TABLE), ["path", "sheet", "row_idx"])
             .groupBy("path", "sheet", (F.col("row_idx") - 1).alias("header_row")).agg(F.first("cells").alias("period_cells")))
    pairs = materialized(found.join(below, ["path", "sheet", "header_row"], "left"))
    keys = ["path", "sheet", "layout", "header_row", "next_header"]
    by_position = F.map_from_entries(F.collect_list(F.struct("position", "date")))
    dated = (header_positions(pairs.where(F.col("layout") != PERIODS_DOWN), keys, rules).where(F.col("date").isNotNull())
             .groupBy(*keys).agg(by_position.alias("dates"), F.max("position").alias("last"))
             .select(*keys, F.transform(F.sequence(F.lit(0), "last"), lambda i: F.try_element_at("dates", i)).alias("dates")))

    def text(cells: str, i: Column) -> Column:
        return F.nullif(strip(F.get(F.col(cells), i)), F.lit(""))

    width = F.greatest(F.coalesce(F.size("header_cells"), F.lit(0)), F.coalesce(F.size("period_cells"), F.lit(0)))
    labels = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.coalesce(text("period_cells", i), text("header_cells", i)))
    named = pairs.where(F.col("layout") == PERIODS_DOWN).select(*keys, F.lit(None).cast("array<date>").alias("dates"), labels.alias("labels"))
    return named.unionByName(dated.withColumn("labels", F.lit(None).cast("array<string>")))


def extract_all_series(rows: DataFrame, rules: LayoutRules = RULES, block_rows: int = BLOCK_ROWS,
                       only: DataFrame | None = None) -> DataFrame:
    """One row per numeric cell that has a date, in every table of ``rows``.

    For each layout a row belongs to the nearest header row above it, and data begins two rows
    below the header.  ``label`` names the series: the row's concept, or the column's name where
    periods run down; wide rows without a label give nothing.  ``section`` is the last single
    filled cell above, as long as it stands in the same table.  Copies of a row count once.
    ``only`` (path, sheet, layout, header_row) limits the result to some of the tables."""
    placed = rows.select("path", "sheet", "row_idx", "cells", F.floor(F.col("row_idx") / block_rows).cast("int").alias("block"))
    # Few rows for each block, so all uses below read them from one written copy.
    blocks = materialized(marks(placed, rules).groupBy(*BLOCK).agg(
        *[F.max(c).alias(c) for c in CARRIED], F.array_distinct(F.collect_list("opens")).alias("headers"),
        F.count(F.lit(1)).alias("n_rows")))
    earlier = Window.partitionBy("path", "sheet").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*BLOCK, *[F.max(c).over(earlier).alias(f"{c}_before") for c in CARRIED])
    found = headers(rows, blocks, rules)
    if only is not None:
        found = found.join(only.select("path", "sheet", "layout", "header_row"), ["path", "sheet", "layout", "header_row"], "left_semi")
    # A table with its dates and names for each block that it reaches into.
    tables = found.join(carry, ["path", "sheet"]).where(
        (F.col("block") >= F.floor((F.col("header_row") + 2) / block_rows))
        & (F.col("next_header").isNull() | (F.col("block") <= F.floor((F.col("next_header") - 1) / block_rows))))

    # The one shuffle of cells: windows and the join below need rows by block.
    tasks = (blocks.agg(F.sum("n_rows")).first()[0] or 0) // TASK_ROWS
    more = [tasks] if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    here = marks(placed.repartition(*more, *BLOCK), rules)
    in_block = Window.partitionBy(*BLOCK).orderBy("row_idx")
    above = in_block.rangeBetween(Window.unboundedPreceding, -1)
    to_here = in_block.rangeBetween(Window.unboundedPreceding, 0)
    # Row numbers come first in every mark, so the largest is the nearest.
    known = here.select(*BLOCK, "row_idx", "cells", F.lag("row_idx").over(in_block).alias("previous"),
                        F.max("title").over(above).alias("title"), F.max("years").over(to_here).alias("years")).where(
        F.col("previous").isNull() | (F.col("previous") != F.col("row_idx")))
    in_table = F.col("header_row") + 2
    data = known.join(tables, list(BLOCK)).where(
        (F.col("row_idx") >= in_table) & (F.col("next_header").isNull() | (F.col("row_idx") < F.col("next_header")))).withColumns(
        {c: F.coalesce(c, f"{c}_before") for c in CARRIED})

    down = F.col("layout") == PERIODS_DOWN
    row_date = F.when(down & (F.col("years.row_idx") >= in_table),
                      period_date(F.lit(PERIODS_DOWN), F.col("years.year"), quarter_number(cell(2))))
    concept = F.when(F.col("layout") == QUARTERS_ACROSS, strip(cell(1))).when(F.col("layout") == MONTHS_ACROSS, strip(cell(0)))
    first = F.when(down, 3).when(F.col("layout") == QUARTERS_ACROSS, 2).otherwise(1)
    named = data.select(
        "path", "sheet", "layout", "header_row", "row_idx", "cells", "dates", "labels",
        row_date.alias("row_date"), F.nullif(concept, F.lit("")).alias("concept"), first.alias("first"),
        F.when(F.col("layout") == QUARTERS_ACROSS, strip(cell(0))).alias("code"),
        F.when(F.col("title.row_idx") >= in_table, F.col("title.text")).alias("section")).where(
        F.when(down, F.col("row_date").isNotNull()).otherwise(F.col("concept").isNotNull()))
    cells = F.transform("cells", lambda c, i: F.struct(
        i.alias("position"), F.coalesce("concept", F.get("labels", i)).alias("label"),
        F.coalesce("row_date", F.get("dates", i)).alias("date"), to_number(c).alias("value")))
    kept = F.filter(cells, lambda c: c["value"].isNotNull() & c["date"].isNotNull() & (c["position"] >= F.col("first")))
    return named.select("path", "sheet", "layout", "header_row", "row_idx", "section", "code", F.inline(kept)).select(
        "path", "sheet", "layout", "header_row", "row_idx", "position", "section", "code", "label", "date", "value")


def propose_specs(series: DataFrame, specs: DataFrame) -> DataFrame:
    """A preset for every series in ``series`` that no spec reads yet.

    Presets read below a sheet's first header, so ``series`` should come from :func:`extract_all_series`
    with ``only`` these tables.  A series is a code and label, a label, or a column position, by
    layout; case in labels doesn't matter, and the spelling that most workbooks use is proposed."""
    by_code, by_place = F.col("layout") == QUARTERS_ACROSS, F.col("layout") == PERIODS_DOWN
    key = ["layout", "sheet", "code", "name", "measure_pos"]
    rows = (series.where(~by_code | (F.coalesce("code", F.lit("")) != ""))
            .select("layout", "sheet", "code", F.when(~by_place, F.lower("label")).alias("name"),
                    F.when(by_place, F.col("position")).alias("measure_pos"), "label", "path", "date"))
    # Workbooks and dates of a series are told apart separately: together they are as many as the cells.
    spelling = F.struct("label", "path", F.lit(None).cast("date").alias("date"))
    period = F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("path"), "date")
    seen = materialized(rows.select(*key, F.inline(F.array(spelling, period))).distinct())
    spelt = (seen.where(F.col("label").isNotNull()).groupBy(*key, "label").agg(F.count("path").alias("n"))
             .groupBy(*key).agg(F.min(F.struct(-F.col("n"), "label")).alias("best")).select(*key, "best.label"))
    covered = seen.groupBy(*key).agg(
        F.count_distinct("path").alias("n_paths"), F.count("date").alias("n_dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    read = specs.select(
        "layout", "sheet", F.when(by_code, F.col("row_code")).alias("code"), F.when(~by_place, F.lower("row_label")).alias("name"),
        F.when(by_place, F.col("measure_pos")).alias("measure_pos"))

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in key])

    proposed = covered.join(read, same(covered, read), "left_anti")
    return proposed.join(spelt, same(proposed, spelt), "left").select(
        proposed["layout"], proposed["sheet"], proposed["code"], spelt["label"], proposed["measure_pos"],
        "n_paths", "n_dates", "first_date", "last_date")
