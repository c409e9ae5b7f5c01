"""Near-duplicates by ProbMinHash signatures, banding and exact verification.

Every distinct five-word shingle of a text is a Poisson process whose rate is its count.  Its
arrivals hit random registers, and each register keeps the shingle that arrived first.  A
shingle stops as soon as its next arrival comes after every register's first.  Two texts then
agree in a register with the probability Jaccard similarity of their weighted shingles.  A text
with repeated shingles has a second signature, with all rates 1: one line repeated many times
changes the weighted similarity a lot, but hardly that of the sets.

Texts that agree in a whole band of registers are candidates.  In each band's bucket all are
compared with a leader, the smallest doc_id; only buckets whose other members are in different
groups after that are compared in full, block against block.  Similarity is the Jaccard
similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, stored, whole_text
from annexa.llm.components import components
from annexa.llm.shingles import mixed, shingle_sets
from annexa.operators.ranking import broadcast_if_small

SIMILARITY = 0.8
BANDS, ROWS = 20, 4
# A block of a bucket holds about this many shingles; each member counts as MEMBER_WEIGHT more.
BLOCK_WEIGHT, MEMBER_WEIGHT = 250_000, 250
SHINGLES_AT_ONCE = 2048
BLOCK_BYTES = 1 << 19
SMALL_TABLE = 500_000


def signatures(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int,
               registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text, of shingles sorted by ``owner``."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, state, weight, of = np.zeros(len(owner)), shingles, counts.astype(float), owner
    ids = shingles
    while len(of):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / weight
        place = of * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero(time < first[place])
        np.minimum.at(first, place[early], time[early])
        won = early[time[early] == first[place[early]]]
        winner[place[won]] = ids[won]
        go_on = time < first.reshape(texts, registers).max(axis=1)[of]
        time, state, weight, of, ids = (x[go_on] for x in (time, state, weight, of, ids))
    return winner.reshape(texts, registers)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """doc_ids and texts, ASCII letters lower-cased, about BLOCK_BYTES at a time."""
    for batch in batches:
        texts = pc.cast(pc.ascii_lower(batch.column("_text")), pa.binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a < b:
                yield batch.column("doc_id").slice(a, b - a), texts.slice(a, b - a).to_pylist()


def _bands(signed: np.ndarray) -> np.ndarray:
    """Names of the bands of registers of each signature."""
    signed = signed.reshape(len(signed), BANDS, ROWS)
    bands = np.arange(BANDS, dtype=np.uint64)[None, :]
    for i in range(ROWS):
        bands = mixed(bands + signed[:, :, i] + np.uint64(i + 1))
    return bands


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _blocks(batches):
        owner, shingles, counts = shingle_sets(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        parts = np.split(shingles, np.cumsum(sizes)[:-1])
        keys = [int.from_bytes(hashlib.blake2b(p.tobytes(), digest_size=8).digest(), "little", signed=True)
                for p in parts]
        bands = _bands(signatures(owner, shingles, counts, len(texts), BANDS * ROWS))
        # Without repeated shingles, the bands of weights 1 are the same.
        repeats = np.zeros(len(texts), bool)
        repeats[owner[counts > 1]] = True
        inside, plain = repeats[owner], bands.copy()
        number = np.cumsum(repeats) - 1
        plain[repeats] = _bands(signatures(number[owner[inside]], shingles[inside], np.ones(inside.sum()),
                                           int(repeats.sum()), BANDS * ROWS))
        kept = np.concatenate([np.ones_like(bands, bool), plain != bands], axis=1)
        ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([bands, plain], axis=1)[kept].view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists],
                                         names=["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _blocks(batches):
        owner, shingles, _ = shingle_sets(texts)
        parts = np.split(shingles, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
        yield pa.RecordBatch.from_arrays([ids, pa.array([p.tobytes() for p in parts], pa.binary())],
                                         names=["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def _sets_of(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents that ``rows`` (doc_id) name."""
    needed = stored(rows.select(F.col("doc_id").alias("_needed")).distinct(), "near-dedup-needed")
    texts = docs.join(broadcast_if_small(needed, SMALL_TABLE), F.col("doc_id") == F.col("_needed"), "left_semi")
    return stored(texts.mapInArrow(_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "near-dedup-sets")


def _links_to_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of a member and a leader that reach the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(_similar, "a long, b long")


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``."""
    names, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    from_left = row < len(left)
    common = np.isin(np.arange(len(names)), column[from_left]) & np.isin(np.arange(len(names)), column[~from_left])
    inside = common[column]
    row, column = row[inside], (np.cumsum(common) - 1)[column[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + SHINGLES_AT_ONCE])
        has = np.zeros((len(left) + len(right), SHINGLES_AT_ONCE), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def _links_of_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what is similar between two blocks of a bucket, or inside one."""
    ids, groups = cell["doc_id"].to_numpy(), cell["group"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
    sizes = np.array([len(x) for x in sets])
    low, high = (np.flatnonzero(cell["block"] == cell[side]) for side in ("low", "high"))
    label = np.arange(len(ids))
    if len(low) and len(high):
        shared = shared_shingles([sets[i] for i in low], [sets[i] for i in high])
        near = shared >= SIMILARITY * (sizes[low][:, None] + sizes[high] - shared)
        a, b = np.nonzero(near & (groups[low][:, None] != groups[high]))
        a, b, before = low[a], high[b], None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
    linked = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})


def _links_across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members of one bucket that their leaders left in different groups.

    A bucket is cut into blocks of bounded weight, and each two blocks meet in a cell of their own,
    so a shingle set travels once for each block and not for each pair.  Buckets with the same
    members are compared once."""
    placed = stored(members.join(groups, F.col("doc_id") == F.col("node"), "left")
                    .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")),
                    "near-dedup-placed")
    buckets = placed.groupBy("band").agg(
        F.min("group").alias("_g"), F.max("group").alias("_h"), F.count("*").alias("_n"), F.min("doc_id").alias("_first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("_members"), F.sum(F.col("n_shingles") + MEMBER_WEIGHT).alias("_weight"))
    buckets = buckets.where("_g <> _h").groupBy("_n", "_first", "_members", "_weight").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("_weight") / BLOCK_WEIGHT)
    cells = (placed.join(buckets.select("band", blocks.alias("_blocks")), "band")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), "_blocks"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
             .select("band", "doc_id", "group", "block", F.least("block", "_other").alias("low"),
                     F.greatest("block", "_other").alias("high")))
    return (cells.join(sets, "doc_id").groupBy("band", "low", "high")
            .applyInPandas(_links_of_cell, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_shingles of every row of ``docs`` (doc_id, text).

    class_id is the smallest doc_id of the group that links of similarity 0.8 or more form.  A
    text without words is alone in its class, and so is a missing one.  Texts of fewer than five
    words are alike only when their words are the same.  Rows that repeat a doc_id count as one
    document.  Other columns don't matter, and an empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
    signed = stored(docs.mapInArrow(_signed, "doc_id long, n_shingles long, set_key long, bands array<long>"),
                    "near-dedup-signatures")
    some = signed.where("n_shingles > 0")
    # Texts with the same shingles are one; the smallest doc_id stands for them.
    same = stored(some.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "near-dedup-sets")
    first = same.select(F.col("first").alias("doc_id"))
    buckets = stored(some.select("doc_id", "n_shingles", "bands").join(first, "doc_id")
                     .select("doc_id", "n_shingles", F.explode("bands").alias("band")), "near-dedup-bands")
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("_last"))
    members = stored(buckets.join(leaders.where("leader <> _last").select("band", "leader"), "band")
                     .where("doc_id <> leader"), "near-dedup-members")
    pairs = stored(members.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), "near-dedup-pairs")
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    groups = components(_links_to_leaders(pairs, sets))
    more = _links_across_groups(members, groups, sets)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    classes = stored(same.join(groups, F.col("first") == F.col("node"), "left")
                     .where("n > 1 or component is not null")
                     .select(F.col("set_key").alias("_key"), F.coalesce("component", "first").alias("class_id")),
                     "near-dedup-classes")
    return (signed.withColumn("_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
            .join(broadcast_if_small(classes, SMALL_TABLE), "_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_shingles"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(documents(spark, tables_dir))
