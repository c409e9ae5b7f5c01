"""Passages repeated across documents, found by bucket-pointer refinement of suffixes.

Every position of every text begins a suffix; two suffixes share a passage if their first 50 bytes
are equal.  Sorting all suffixes of a corpus would move every text many times over, so the work is
dealt by anchors: of the 25-byte strings inside any 50 bytes, the one with the smallest hash.  Equal
passages have equal anchors, and neighbouring passages mostly share theirs.

1. Texts are packed into blocks.  Blocks send the sorted, coded names of their anchors to the names'
   owners and learn which of them other blocks have too.
2. For these anchors alone they send the bytes around them, in which all passages with that anchor lie.
3. Owners refine buckets of the suffixes in these bytes: buckets of equal first 8 bytes are split by the
   buckets of the suffixes 8 bytes on, the finer ones by those 16 bytes on, and so to 50.  Buckets are
   made by sorting bytes and never by a hash, so that only equal passages share one.
4. Blocks learn the first document of each passage and cut what an earlier document has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, stored, whole_text
from annexa.llm.shingles import mixed

ANCHOR = 25
LENGTH = 50
REACH = LENGTH - ANCHOR
AROUND = REACH + LENGTH
#: Text in a block, and text whose anchors one owner compares at a time.
BLOCK_BYTES = 4 << 20
OWNER_BYTES = 8 << 20
SLICE = 1 << 13
_GAP = b"\xff" * REACH  # no byte of UTF-8, so no passage reaches over it
_BASE = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 25 bytes from each position on."""
    one = data.astype(np.uint64) + np.uint64(1)
    eight = one
    for width in (1, 2, 4):
        eight = eight[:-width] * _power(width) + eight[width:]
    sixteen = eight[:-8] * _power(8) + eight[8:]
    return mixed((sixteen[:-9] * _power(8) + eight[16:-1]) * _power(1) + one[24:])


def _sliding(best: np.ufunc, x: np.ndarray) -> np.ndarray:
    """``best`` of each 26 neighbours."""
    for width in (1, 2, 4, 8, REACH + 1 - 16):
        x = best(x[:-width], x[width:])
    return x


def anchors(data: np.ndarray, begins: np.ndarray, step: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 48-bit names of the anchors of all passages; ``begins`` marks where one begins."""
    places, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a in range(0, len(data) - LENGTH + 1, step):
        hashes = _string_hashes(data[a:a + step + LENGTH - 1])
        least = _sliding(np.minimum, hashes)
        least = np.pad(np.where(begins[a:a + len(least)], least, np.uint64(0)), REACH)
        found = np.flatnonzero(hashes == _sliding(np.maximum, least))
        places.append(found + a)
        names.append(mixed(hashes[found]) >> np.uint64(16))
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(names)[first]


class Block(NamedTuple):
    """Texts side by side, with gaps between them, and their anchors in order."""

    data: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    begins: np.ndarray
    places: np.ndarray
    names: np.ndarray
    rows: np.ndarray


def _opened(row: dict) -> Block:
    data = np.frombuffer(zstandard.decompress(row["texts"]), np.uint8)
    sizes = np.array(row["sizes"], np.int64)
    starts = np.cumsum(sizes + REACH) - sizes
    known = np.array([i is not None for i in row["ids"]], bool)
    long = known & (sizes >= LENGTH)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts[long]] += 1
    steps[(starts + sizes - LENGTH + 1)[long]] -= 1
    begins = np.cumsum(steps[:-1], dtype=np.int8) > 0
    places, names = anchors(data, begins)
    ids = np.array([i or 0 for i in row["ids"]], np.int64)
    return Block(data, ids, starts, sizes, begins, places, names, np.searchsorted(starts, places, "right") - 1)


def _owners(names: np.ndarray, owners: int) -> np.ndarray:
    """Names are spread evenly, so equal ranges of them are equal shares."""
    return ((names >> np.uint64(24)) * np.uint64(owners) >> np.uint64(24)).astype(np.int64)


def _coded(names: np.ndarray) -> bytes:
    """Sorted numbers as differences, bytes of equal weight side by side."""
    return zstandard.compress(np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decoded(coded: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(coded), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _by_row(task: Callable[[dict], Iterator[dict]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(task(batch.slice(i, 1).to_pylist()[0])), schema)

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_bytes", pa.int64()), ("texts", pa.binary())])
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("body")).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a < b:
                texts = batch.column("body").slice(a, b - a).to_pylist()
                sizes = [len(t) for t in texts]
                packed = zstandard.compress(_GAP + _GAP.join(texts) + 2 * _GAP, 3)
                row = {"ids": batch.column("doc_id").slice(a, b - a).to_pylist(), "sizes": sizes, "n_bytes": sum(sizes), "texts": packed}
                yield pa.RecordBatch.from_pylist([row], schema)


def _name_lists(owners: int):
    def task(row: dict) -> Iterator[dict]:
        names = np.unique(_opened(row).names)
        owner, first = np.unique(_owners(names, owners), return_index=True)
        for o, part in zip(owner, np.split(names, first[1:])):
            yield {"owner": int(o), "block": row["block"], "names": _coded(part)}

    return _by_row(task, pa.schema([("owner", pa.int64()), ("block", pa.int64()), ("names", pa.binary())]))


def _names_of_several(lists: pa.Table) -> pa.Table:
    """For each block, a bit for each of its names: whether another block has it too."""
    names = [_decoded(x) for x in lists.column("names").to_pylist()]
    _, which, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    parts = np.split(count[which] > 1, np.cumsum([len(n) for n in names])[:-1])
    return pa.table({"owner": lists.column("owner"), "block": lists.column("block"),
                     "reply": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def _merged(around: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of ``around`` in order of their anchors' names, the smallest of the ``ids`` of each,
    a number that anchors of one name share, and for each given row its distinct one."""
    def hashed(a: int, b: int) -> np.ndarray:
        total = np.zeros(len(around), np.uint64)
        for i in range(a, b):
            total = total * np.uint64(_BASE) + around[:, i] + np.uint64(1)
        return mixed(total)

    name = mixed(hashed(REACH, REACH + ANCHOR)) >> np.uint64(28)
    order = np.argsort(name << np.uint64(28) | hashed(0, AROUND) >> np.uint64(36), kind="stable")
    ranked = around[order]
    new = np.ones(len(order), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], first) if len(first) else ids
    return ranked[first], least, name[order][first], which


def _asked(row: dict, owners: int) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block, which of its anchors other documents may have, and what ``_merged`` says of the bytes around these."""
    block = _opened(row)
    names, first, which = np.unique(block.names, return_index=True, return_inverse=True)
    last = np.zeros(len(names), np.int64)
    np.maximum.at(last, which, block.rows)
    shared = last > block.rows[first]
    sizes = np.unique(_owners(names, owners), return_counts=True)[1]
    bits = [np.unpackbits(np.frombuffer(r["reply"], np.uint8), count=n) for r, n in zip(row["common"] or [], sizes, strict=True)]
    shared |= np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
    asked = np.flatnonzero(shared[which])
    around = np.lib.stride_tricks.sliding_window_view(block.data, AROUND)[block.places[asked] - REACH]
    distinct, least, name, which = _merged(around, block.ids[block.rows[asked]])
    return block, asked, distinct, least, name, which


def _surroundings(owners: int):
    def task(row: dict) -> Iterator[dict]:
        _, _, distinct, least, name, _ = _asked(row, owners)
        owner, first = np.unique(_owners(name << np.uint64(12), owners), return_index=True)
        for o, a, b in zip(owner, first, [*first[1:], len(name)]):
            yield {"owner": int(o), "block": row["block"], "around": zstandard.compress(distinct[a:b].tobytes(), 3),
                   "ids": zstandard.compress(least[a:b].tobytes(), 1)}

    return _by_row(task, pa.schema([("owner", pa.int64()), ("block", pa.int64()), ("around", pa.binary()), ("ids", pa.binary())]))


def refined(around: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For the 50 bytes from each of the first 26 places of each row on, the smallest of the ``ids`` of rows that have them."""
    order = np.argsort(ids, kind="stable")
    prefix = around[order].astype(np.uint64)
    for width in (1, 2, 4):
        prefix = prefix[:, :-width] << np.uint64(8 * width) | prefix[:, width:]
    for known, further in ((8, 8), (16, 16), (32, LENGTH - 32)):
        bucket = np.unique(prefix, return_inverse=True)[1].reshape(prefix.shape).astype(np.uint64)
        prefix = bucket[:, :-further] * np.uint64(bucket.size) + bucket[:, further:]
    _, first, bucket = np.unique(prefix, return_index=True, return_inverse=True)
    found = np.empty(prefix.shape, np.int64)
    found[order] = ids[order][first // prefix.shape[1]][bucket].reshape(prefix.shape)
    return found


def _first_documents(asked: pa.Table) -> pa.Table:
    """For each block, the first document of every passage around its anchors."""
    parts = [np.frombuffer(zstandard.decompress(x), np.uint8).reshape(-1, AROUND) for x in asked.column("around").to_pylist()]
    ids = np.concatenate([np.frombuffer(zstandard.decompress(x), np.int64) for x in asked.column("ids").to_pylist()])
    distinct, least, name, which = _merged(np.concatenate(parts), ids)
    found = np.repeat(least[:, None], REACH + 1, axis=1)
    _, group, size = np.unique(name, return_inverse=True, return_counts=True)
    open_ones = np.flatnonzero(size[group] > 1)  # an anchor with the same bytes around it everywhere is settled
    edges = np.flatnonzero(np.diff(group[open_ones], prepend=-1))
    cuts = edges[np.flatnonzero(np.diff(edges // SLICE, prepend=-1))]
    for part in np.split(open_ones, cuts[1:]):
        if len(part):
            found[part] = refined(distinct[part], least[part])
    replies = [zstandard.compress(found[w].tobytes(), 1) for w in np.split(which, np.cumsum([len(p) for p in parts])[:-1])]
    return pa.table({"owner": asked.column("owner"), "block": asked.column("block"), "reply": pa.array(replies, pa.binary())})


_CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                  ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _cut(owners: int):
    def task(row: dict) -> Iterator[dict]:
        block, asked, _, _, _, which = _asked(row, owners)
        replies = [np.frombuffer(zstandard.decompress(r["reply"]), np.int64) for r in row["firsts"] or []]
        firsts = np.concatenate([np.zeros(0, np.int64), *replies]).reshape(-1, REACH + 1)
        steps = np.zeros(len(block.data) + 1, np.int32)
        repeated = np.zeros(len(block.data), bool)
        for i in range(REACH + 1):
            earlier = firsts[which, i] < block.ids[block.rows[asked]]
            repeated[block.places[asked][earlier] - REACH + i] = True
        begins = np.flatnonzero(repeated & block.begins)
        steps[begins] += 1
        steps[begins + LENGTH] -= 1
        removed = np.cumsum(steps[:-1]) > 0
        for doc_id, a, n in zip(row["ids"], block.starts, block.sizes):
            gone = removed[a:a + n]
            rest = block.data[a:a + n][~gone].tobytes()
            yield {"doc_id": doc_id, "n_bytes": int(n), "n_removed": int(gone.sum()),
                   "n_spans": int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                   "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept": rest}

    return _by_row(task, _CUT)


def _replies(replies: DataFrame, name: str) -> DataFrame:
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("owner", "reply"))).alias(name))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes that lie in a 50-byte string which also
    begins in a document with a smaller doc_id: doc_id, n_bytes, n_removed, n_spans, kept_sha256
    and kept, the remaining bytes.

    Strings are judged on the texts as given, and never cross from one text to the next.  A
    missing text is empty.  Rows that repeat a doc_id are one document to each other, so they
    remove nothing from one another; a row without a doc_id comes neither before nor after others and
    stays whole.  Other columns don't matter."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("body"))
    blocks = stored(docs.mapInArrow(_blocks, "ids array<long>, sizes array<long>, n_bytes long, texts binary")
                    .withColumn("block", F.monotonically_increasing_id()), "repeats-blocks", compression="uncompressed")
    owners = 1 + (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // OWNER_BYTES
    reply = "owner long, block long, reply binary"
    names = blocks.mapInArrow(_name_lists(owners), "owner long, block long, names binary")
    common = stored(_replies(names.groupBy("owner").applyInArrow(_names_of_several, reply), "common"), "repeats-common")
    known = blocks.join(common, "block", "left")
    asked = known.mapInArrow(_surroundings(owners), "owner long, block long, around binary, ids binary")
    firsts = stored(_replies(asked.groupBy("owner").applyInArrow(_first_documents, reply), "firsts"), "repeats-firsts")
    return known.join(firsts, "block", "left").mapInArrow(
        _cut(owners), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents."""
    return without_repeats(documents(spark, tables_dir)).drop("kept")
