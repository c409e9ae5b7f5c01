"""Long series spliced from the releases that published parts of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annexa.operators.ranking import broadcast_if_small, materialized

MANY_INDICATORS = 10_000


def releases(built: DataFrame) -> DataFrame:
    """What each workbook publishes of each indicator: indicator, path and points (date, value) by date.

    Where a workbook has a date twice, the smallest spec_id and then position count."""
    once = built.groupBy("indicator", "path", "date").agg(F.min_by("value", F.struct("spec_id", "position")).alias("value"))
    return once.groupBy("indicator", "path").agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("points"))


def _scored(left: DataFrame, state: DataFrame | None) -> DataFrame:
    """Releases beside the segment that their indicator has so far: whether they can be linked to it, by
    which factor, and which points they would add."""
    if state is None:
        beside = left.select("*", F.lit(0).alias("segment"), F.expr("CAST(map() AS map<date, double>)").alias("held"))
    else:
        beside = left.join(broadcast_if_small(state.select("indicator", "segment", "held"), MANY_INDICATORS), "indicator")
    shared = beside.withColumn("shared", F.expr("filter(points, p -> map_contains_key(held, p.date))"))
    sums = shared.withColumns({
        "theirs": F.expr("aggregate(shared, 0D, (total, p) -> total + p.value)"),
        "ours": F.expr("aggregate(shared, 0D, (total, p) -> total + held[p.date])"),
        "added": F.expr("filter(points, p -> NOT map_contains_key(held, p.date))"),
    })
    return sums.withColumn("linked", F.expr("theirs > 0 AND ours > 0")).withColumn("factor", F.expr("IF(linked, ours / theirs, 1D)"))


def _next_releases(scored: DataFrame) -> DataFrame:
    """Per indicator, the newest release that can be linked and adds dates; without one, the newest
    that can't be linked, which starts the next segment."""
    release = F.struct("path", "factor", "added", "points", "segment", "held", "linked")
    found = scored.where("NOT linked OR size(added) > 0").groupBy("indicator").agg(
        F.max_by(release, F.struct("linked", "path")).alias("r"))
    return found.select(
        "indicator", "r.path", "r.factor", "r.linked",
        F.expr("IF(r.linked, r.segment, r.segment + 1)").alias("segment"),
        F.expr("IF(r.linked, r.added, r.points)").alias("added"),
        F.expr("IF(r.linked, r.held, CAST(map() AS map<date, double>))").alias("before"),
    ).select("indicator", "segment", "path", "factor", "linked", "added", F.expr(
        "map_concat(before, map_from_entries(transform(added, p -> struct(p.date, p.value * factor))))").alias("held"))


def splice_releases(built: DataFrame, out: str) -> DataFrame:
    """One long series per indicator and segment from all releases in ``built`` (a tidy build with lineage):
    indicator, segment, date, value, published_value, factor, path.

    The release with the largest path starts segment 1 as published.  Then the newest release left that
    can be linked adds the dates that the segment lacks, times the factor that brings its sum over the
    shared dates to the segment's; both sums must be positive.  When none can be linked, the newest one
    left starts the next segment.

    Releases that add no date change nothing, so each step goes straight to the next one that does, for all
    indicators at once.  There are at most as many steps as dates and segments of one indicator.  Steps are
    written under ``out``, a folder of this run."""
    spark = built.sparkSession
    left, state, step = materialized(releases(built)), None, 0
    while step == 0 or not left.isEmpty():
        scored = _scored(left, state)
        _next_releases(scored).write.parquet(f"{out}/step={step}")
        state = spark.read.parquet(f"{out}/step={step}")
        chosen = state.select("indicator", F.col("path").alias("chosen"), F.col("linked").alias("goes_on"))
        # Linked releases newer than the chosen one have had their turn, and all of them when a segment ends.
        beside = scored.join(broadcast_if_small(chosen, MANY_INDICATORS), "indicator")
        left = materialized(beside.where(
            "IF(goes_on, NOT (linked AND path >= chosen), NOT linked AND path <> chosen)").select(*left.columns))
        step += 1
    return spark.read.schema(state.schema).parquet(out).select("indicator", "segment", "path", "factor", F.inline("added")).select(
        "indicator", "segment", "date", (F.col("value") * F.col("factor")).alias("value"),
        F.col("value").alias("published_value"), "factor", "path")
