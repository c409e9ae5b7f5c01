"""Quality rules: surface counts and a hashed n-gram log-likelihood ratio.

Words and pairs of neighbouring words are hashed into a fixed number of buckets, over the
whole corpus and over the trusted documents.  A document's score is the mean, over its n-grams, of the log ratio of the
two multinomials; every document at or above one fixed threshold is kept.  No rule draws
random numbers, so reruns agree.

Everything runs as Spark expressions.  Texts are read once: their counts and their n-grams'
buckets are stored and serve both the corpus counts and the scores.
Only the bucket table, whose size is fixed, goes through the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import WORD, WORD_GAP, documents, stored, whole_text
from annexa.sources.tables import read_table

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BUCKETS = 1 << 16
MIN_SCORE = -0.08
MAX_TRUSTED = 500_000
SMOOTHING = 20.0
# Buckets are stored in rising order as bit-packed differences, about a byte each.
PACKED = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}


def _word_hashes(words: Column | str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(hashes: str, distance: int) -> Column:
    """Each hash mixed with the one ``distance`` further on; near the end with nothing."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """doc_id of documents labelled good: at most ``limit``, those first by the hash of their id."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def surface_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and _grams, the
    sorted buckets of the text's words and word pairs.

    A missing text counts as empty.  n_repeat_words counts the words lying in a run of eight
    words that the text holds at least twice, its first place included."""
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def repeated(hashes: str) -> Column:
        return F.size(hashes) > F.size(F.array_distinct(hashes))

    # Only a text that repeats four words in a row can repeat eight; few do.
    eights = F.when(repeated("_fours") & (F.size("_words") >= WINDOW),
                    F.slice(_joined("_fours", 4), 1, F.size("_words") - (WINDOW - 1)))
    runs = F.when(repeated("_eights"), F.sort_array(
        F.transform("_eights", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    twice = F.filter("_runs", lambda x, k: (x["h"] == F.get("_runs", k - 1)["h"])
                     | (x["h"] == F.get("_runs", k + 1)["h"]))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.get("_starts", k + 1) - p)),
        F.lit(0), lambda a, b: a + b)
    return (docs
            .withColumn("n_symbols", F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_texts", F.array_remove(F.split(text, WORD_GAP), ""))
            .withColumn("word_chars", F.length(F.array_join("_texts", "")).cast("long"))
            .withColumn("_words", F.transform("_texts", lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("_pairs", _joined("_words", 1))
            .withColumn("_grams", F.sort_array(F.transform(F.concat("_words", "_pairs"),
                                                           lambda h: F.pmod(h, F.lit(buckets)).cast("int"))))
            .withColumn("_fours", _joined("_pairs", 2))
            .withColumn("_eights", eights).withColumn("_runs", runs).withColumn("_starts", starts)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_lines", "_texts", "_words", "_pairs", "_fours", "_eights", "_runs", "_starts"))


def bucket_ratios(counted: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to raw probability of each bucket.

    Raw counts cover every row of ``counted`` (doc_id, _grams).  ``trusted`` (doc_id) is
    broadcast, so it must be bounded, as ``trusted_ids`` is.  Raw counts are scaled to the size of
    the trusted ones, then both are smoothed, which keeps rare words near 0.  Without trusted
    documents every ratio is 0."""
    good = F.broadcast(trusted.select(F.col("doc_id").alias("_good")))
    counts = (counted.join(good, F.col("doc_id") == F.col("_good"), "left")
              .select(F.col("_good").isNotNull().cast("long").alias("_in"), F.explode("_grams").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("_in").alias("good")).collect())
    raw, target = [0] * buckets, [0] * buckets
    for row in counts:
        raw[row["bucket"]], target[row["bucket"]] = row["raw"], row["good"]
    share = sum(target) / max(1, sum(raw))
    return [round(math.log((t + SMOOTHING) / (r * share + SMOOTHING)), 6) for t, r in zip(target, raw)]


def likelihood_ratio(ratios: list[float]) -> Column:
    """Mean log ratio over the buckets in _grams; 0 for a text without words."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("_grams", F.lit(0.0), lambda a, g: a + F.get(table, g))
    return F.coalesce(F.try_divide(total, F.size("_grams").cast("double")), F.lit(0.0))


def judged(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None,
           min_score: float = MIN_SCORE, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the surface counts, ``score``, ``base_failed`` and ``kept``; of its own columns
    only doc_id and ``columns``, by default all.

    A text fails the base rules with fewer than 20 words or with more than 30% of its words in
    repeated runs; so empty and missing texts fail.  Other texts are kept when their score
    reaches ``min_score``.  Rows that repeat each other get equal results, and columns of
    ``docs`` with these names are replaced.  An empty table gives an empty result."""
    own = [c for c in docs.columns if c != "doc_id" and c not in (docs.columns if columns is None else columns)]
    counted = stored(surface_counts(docs, buckets).drop(*own), "quality-counts", **PACKED)
    ratios = bucket_ratios(counted.select("doc_id", "_grams"), trusted_ids(labels), buckets)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumn("score", likelihood_ratio(ratios)).drop("_grams")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    docs = documents(spark, tables_dir)
    counted = judged(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels"), columns=[])
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "score")
