"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list.  A priority queue holds the rank of every possible
merge; the best is taken first, and entries whose symbols have changed since are skipped.
Encoded words are remembered up to a fixed number, since texts repeat them.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.common import documents, remembered, whole_text

VOCABULARY_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 100_000
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: the byte's own
    where Latin-1 prints it, else the next letters from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one vocabulary file with lower-cased words that end in a suffix."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in {**self.ids, **self.special}.items()}
        self.letters = byte_letters()
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                        + ")") if self.special else None
        self.word = remembered(self._word, REMEMBERED_WORDS)

    def _word(self, word: str) -> tuple[bytes, str]:
        """A word's ids as little-endian 32-bit integers, and its pieces joined by spaces."""
        ids = self.merged([self.letters[b] for b in word.encode()])
        return array("I", ids).tobytes(), " ".join(map(self.strings.__getitem__, ids))

    def merged(self, symbols: list[str]) -> list[int]:
        symbols[-1] += self.suffix
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            after[j] = -1
            if k >= 0:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(queue, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(queue, (ranks[new], h, new))
        return [self.ids[s] for s in symbols if s is not None]

    def encode(self, text: str) -> tuple[bytes, str]:
        """A text's ids as little-endian 32-bit integers, and the text they decode to."""
        codes, pieces = [], []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                codes.append(array("I", [self.special[part]]).tobytes())
                pieces.append(part)
            elif part:
                # One letter at a time, so that a capital sigma has one small form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for code, piece in map(self.word, SPLIT.findall(part)):
                    codes.append(code)
                    pieces.append(piece)
        return b"".join(codes), " ".join(pieces)

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.strings[i] for i in ids)


@lru_cache(1)
def _encoder(definition: str) -> BytePairs:
    return BytePairs(definition)


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _mapped(docs: DataFrame, columns: list[str], definition: str, fields: dict[str, str],
            digest: Callable[[bytes, str], tuple]) -> DataFrame:
    """``columns`` of ``docs`` and the new ``fields`` that ``digest`` makes of ids and decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                rows = [digest(*encoder.encode(t)) for t in part.column("_text").to_pylist()]
                new = [pa.array([r[i] for r in rows], types[kind]) for i, kind in enumerate(fields.values())]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *new], names=[*columns, *fields])

    own = docs.select(*columns, *(F.lit(None).cast(kind).alias(name) for name, kind in fields.items())).schema
    return docs.select(*columns, whole_text().alias("_text")).mapInArrow(run, own)


def encoded(docs: DataFrame, columns: list[str], definition: str) -> DataFrame:
    """``columns`` of ``docs`` with ``ids`` (array of int) and ``n_tokens`` of each text.

    A missing text encodes like an empty one, to no ids.  Every row gives one row; an empty table
    gives none.  Strings of special tokens in a text become these tokens."""
    ids = lambda code, _: (array("I", code).tolist(), len(code) // 4)
    return _mapped(docs, [c for c in columns if c not in ("ids", "n_tokens")], definition,
                   {"ids": "array<int>", "n_tokens": "long"}, ids)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and hashes of the ids and of the decoded text of every document."""
    digests = lambda code, text: (len(code) // 4, hashlib.sha256(code).hexdigest(),
                                  hashlib.sha256(text.encode()).hexdigest())
    return _mapped(documents(spark, tables_dir), ["doc_id"], vocabulary(),
                   {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, digests)
