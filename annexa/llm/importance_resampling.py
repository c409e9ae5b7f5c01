"""Draw documents that look like a target collection: importance resampling over hashed features.

Features are words and pairs of neighbouring words, hashed by CRC-32 into a fixed number of
buckets.  Every bucket gains by how much more common it is in the target than in the corpus; a
document's weight is the mean gain of its features, and Gumbel noise turns the highest scores
into a weighted sample without replacement.

The distinct words of a few megabytes of text, each between two spaces, form an Aho-Corasick
automaton.  A scan emits each word's payload, its checksum and length, and the checksum of a
pair follows from the payloads of its two words.  No feature is ever built as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, stored, whole_text
from annexa.operators.ranking import with_rank
from annexa.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
SCAN_CHARACTERS = 1 << 22  # of the texts that share an automaton
_POLYNOMIAL = 0xEDB88320

# Letters A-Z become small; all other ASCII characters but digits and small letters separate words.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


@lru_cache(64)
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a checksum, as a table for each of its four bytes."""
    if power:
        half = _zero_bytes(power - 1)
        return _moved(half, _moved(half, np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]))
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1)
    return np.stack([step, *[np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)]])


def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return (table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255] ^ table[3][sums >> 24])


def joined_checksums(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each left text followed by the right one, from their checksums and the right
    one's number of bytes."""
    moved = left.copy()
    for power in range(int(right_sizes.max(initial=0)).bit_length()):
        hit = (right_sizes >> power) & 1 == 1
        moved[hit] = _moved(_zero_bytes(power), moved[hit])
    return moved ^ right


def text_features(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the buckets of all features: text after text, the words
    in order and then the pairs."""
    clean = [" " + t.encode().translate(_CLEAN).decode() + " " for t in texts]
    words = list({w for t in clean for w in t.split(" ")} - {""})
    if not words:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.int64)
    automaton = ahocorasick.Automaton()
    for i, word in enumerate(words):
        automaton.add_word(f" {word} ", i)
    automaton.make_automaton()
    payload = [(zlib.crc32(b := w.encode()), zlib.crc32(b" " + b), len(b) + 1) for w in words]
    alone, after_space, sizes = (np.array(c, dtype=t) for c, t in zip(zip(*payload), (np.uint32, np.uint32, np.int64)))

    found = [np.fromiter(map(itemgetter(1), automaton.iter(t)), np.int64) for t in clean]
    n_words = np.array([len(f) for f in found])
    ids = np.concatenate(found)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    paired = np.flatnonzero(text_of[1:] == text_of[:-1])
    right = ids[paired + 1]
    pairs = joined_checksums(alone[ids[paired]], after_space[right], sizes[right])
    hashes = np.concatenate([alone[ids], pairs])
    order = np.argsort(np.concatenate([text_of, text_of[paired]]), kind="stable")
    return n_words, (hashes[order] % buckets).astype(np.int64)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1])
        if size >= SCAN_CHARACTERS:
            yield part
            part, size = [], 0
    yield part


def hashed_features(rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """key, n_words, n_features and features of every row: its buckets as 16-bit numbers."""
    if buckets > 1 << 16:
        raise ValueError("at most 65,536 buckets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("_text")):
                n_words, hashed = text_features(texts, buckets)
                n_features = n_words + np.maximum(n_words - 1, 0)
                packed = np.split(hashed.astype("<u2"), np.cumsum(n_features)[:-1]) if texts else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(at, len(texts)), pa.array(n_words), pa.array(n_features),
                     pa.array([p.tobytes() for p in packed], pa.binary())],
                    names=["key", "n_words", "n_features", "features"])
                at += len(texts)

    return rows.select(F.col(key).cast("long").alias("key"), whole_text().alias("_text")).mapInArrow(
        run, "key long, n_words long, n_features long, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column("features"):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus probability, each bucket counted once more."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target)))
                     for s, t in zip(corpus, target)], dtype=np.int64)


def weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """key, n_words, n_features and weight, the mean gain of the features rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([gains[np.frombuffer(row.as_buffer(), "<u2")].sum() for row in batch.column("features")],
                            dtype=np.int64)
            n = batch.column("n_features").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), batch.column("n_features"),
                 pa.array(sums // np.maximum(n, 1))], names=["key", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "key long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, seed: int = SEED,
              min_words: int = MIN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row of ``docs`` (doc_id, text),
    drawn by likeness to ``target`` (text).

    ``share_percent`` of the rows with at least ``min_words`` words are drawn, those with the
    highest scores; ``rank`` numbers them from 1 and is null on all others.  Equal scores go by
    the smaller doc_id.  Missing texts count as empty and weigh 0.  Rows that repeat a doc_id
    share their noise, each with a rank of its own.  Without target texts all buckets are judged against an
    even spread.  An empty table gives no rows; other columns don't matter."""
    features = stored(hashed_features(docs, "doc_id", buckets), "resampling-features")
    wanted = hashed_features(target.withColumn("_none", F.lit(None)), "_none", buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    scored = stored(weighed(features, gains).withColumnRenamed("key", "doc_id")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "resampling-scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * share_percent // 100
    ranked = with_rank(scored.where(enough), [F.desc("score"), F.asc("doc_id")], kind="long")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts, a quarter of them drawn by it."""
    return resampled(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
