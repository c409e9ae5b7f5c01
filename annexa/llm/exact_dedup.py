"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Each partition sorts the 64-bit fingerprints of its texts and sends them, as coded gaps, to
the owners of fingerprint ranges.  An owner answers with one bit per fingerprint: seen in
another partition or not.  Only texts whose bit is set, or that repeat within their own
partition, are then read again and grouped by their bytes, which settles what is equal.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, stored, whole_text
from annexa.operators.ranking import broadcast_if_small

FINGERPRINTS_PER_OWNER = 2_000_000
SMALL_TABLE = 500_000


def golomb_encode(values: np.ndarray) -> tuple[bytes, int]:
    """Sorted unsigned 64-bit ``values`` as gaps in a Golomb-Rice code, and its parameter.

    A gap's quotient by 2**k is written in unary, its remainder in k bits; all quotients stand
    before all remainders, so that both can be read in bulk."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values)
    k = max(0, int(math.log2(mean * math.log(2)))) if mean > 1 else 0
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    return np.packbits(np.concatenate([unary, rest.ravel()])).tobytes(), k


def golomb_decode(code: bytes, k: int, count: int) -> np.ndarray:
    """The ``count`` values that ``golomb_encode`` coded."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(k)
    rest = bits[ends[-1] + 1:ends[-1] + 1 + count * k].reshape(count, k)
    for i in range(k):
        gaps |= rest[:, i].astype(np.uint64) << np.uint64(i)
    return np.cumsum(gaps, dtype=np.uint64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        hashes = [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(hashes, pa.string())],
                                         names=["doc_id", "text_sha256"])


def _messages(owners: int):
    """One row per owner: the partition's distinct fingerprints, coded, and its rows' doc_ids with
    their place among these fingerprints."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [(b["doc_id"].to_numpy(), b["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))
                for b in batches]
        if not kept:
            return
        ids, prints = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        sender = TaskContext.get().partitionId()
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            values, places = np.unique(prints[a:b], return_inverse=True)
            start = -(-int(owner[a]) * (1 << 32) // owners) << 32
            code, k = golomb_encode(values - np.uint64(start))
            rows.append((sender, int(owner[a]), code, k, len(values), ids[a:b], places.astype(np.int32)))
        yield pd.DataFrame(rows, columns=["sender", "owner", "code", "k", "n", "ids", "places"])

    return send


def _answers(sent: pd.DataFrame) -> pd.DataFrame:
    """For one owner, a bitmap per sender: which of its fingerprints came from others too."""
    lists = [golomb_decode(c, k, n) for c, k, n in zip(sent["code"], sent["k"], sent["n"])]
    values, places, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = (counts > 1)[places]
    parts = np.split(shared, np.cumsum([len(x) for x in lists])[:-1])
    return pd.DataFrame({"sender": sent["sender"], "owner": sent["owner"],
                         "bitmap": [np.packbits(x).tobytes() for x in parts]})


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.zeros(0, np.int64)]
        for bitmap, n, ids, places in zip(batch["bitmap"], batch["n"], batch["ids"], batch["places"]):
            places = np.asarray(places)
            shared = np.unpackbits(np.frombuffer(bitmap, np.uint8))[:n].astype(bool)
            found.append(np.asarray(ids)[(shared | (np.bincount(places, minlength=n) > 1))[places]])
        yield pd.DataFrame({"_suspect": np.concatenate(found)})


def suspect_ids(hashes: DataFrame) -> DataFrame:
    """_suspect: doc_ids of the rows of ``hashes`` (doc_id, text_sha256) that share a fingerprint."""
    spark = hashes.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 hashes.count() // FINGERPRINTS_PER_OWNER + 1)
    prints = hashes.select("doc_id", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long").alias("_p"))
    # 60 bits of the hash, spread over the whole range that owners divide among them
    prints = prints.select("doc_id", F.shiftleft("_p", 4).alias("fingerprint"))
    messages = stored(prints.mapInPandas(
        _messages(owners), "sender int, owner int, code binary, k int, n int, ids array<long>, places array<int>"),
        "exact-dedup-messages")
    answers = (messages.select("sender", "owner", "code", "k", "n").repartition(owners, "owner")
               .groupBy("owner").applyInPandas(_answers, "sender int, owner int, bitmap binary"))
    return (messages.select("sender", "owner", "n", "ids", "places").join(answers, ["sender", "owner"])
            .select("bitmap", "n", "ids", "places").mapInPandas(_suspects, "_suspect long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the row that stays of its equals: doc_id,
    keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same bytes after lower-casing A to Z; a missing text is
    an empty one.  The largest doc_id stays.  Rows that repeat the doc_id that stays are all
    marked as kept.  Other columns don't matter, and an empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashes = stored(docs.mapInArrow(_hashed, "doc_id long, text_sha256 string"), "exact-dedup-hashes")
    suspects = stored(suspect_ids(hashes).distinct(), "exact-dedup-suspects")
    lowered = F.translate(whole_text(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = (docs.join(broadcast_if_small(suspects, SMALL_TABLE), F.col("doc_id") == F.col("_suspect"), "left_semi")
              .groupBy(lowered.alias("_text")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("_text", 256).alias("_hash"), "keep_id", "group_size"))
    groups = stored(groups, "exact-dedup-groups")
    return (hashes.join(broadcast_if_small(groups, SMALL_TABLE), F.col("text_sha256") == F.col("_hash"), "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(documents(spark, tables_dir))
