"""Token counts by greedy longest match, in time linear in the text.

The vocabulary forms a trie.  Where the next letter doesn't continue a match, a failure link
leads to the node for what remains after the longest pieces are taken off, and the number of
these pieces, worked out beforehand, is added.  No piece is ever built, and no letter is read
twice.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm.byte_pairs import byte_letters
from annexa.llm.common import WORD, documents, remembered, whole_text

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 200_000
_WORDS = re.compile(WORD)


class PieceCounter:
    """Counts the longest-match pieces of byte strings; ``pieces`` must hold every single byte."""

    def __init__(self, pieces: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for b in piece:
                if b not in self.next[node]:
                    self.next[node][b] = len(self.next)
                    self.next.append({})
                node = self.next[node][b]
            whole.add(node)
        if len(self.next[0]) < 256:
            raise ValueError("the vocabulary lacks single bytes, so some texts have no pieces")
        self.link = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for b, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.popped[node] = 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while b not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.next[at][b], count
        self.count = remembered(self._count, REMEMBERED_WORDS)

    def _count(self, word: str) -> int:
        """Pieces of a word with the space before it."""
        follow, link, popped = self.next, self.link, self.popped
        node = count = 0
        for b in b" " + word.encode():
            while b not in follow[node]:
                count += popped[node]
                node = link[node]
            node = follow[node][b]
        while node:
            count += popped[node]
            node = link[node]
        return count


@lru_cache(1)
def _counter(definition: str) -> PieceCounter:
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    vocab = json.loads(definition)["model"]["vocab"]
    return PieceCounter([bytes(map(byte_of.__getitem__, s)) for s in vocab if all(c in byte_of for c in s)])


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text).

    Words are what white space separates; each counts with one space before it.  A missing text
    has no words and no tokens, like an empty one.  Other columns don't matter."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value).count
        for batch in batches:
            sizes, totals = [], []
            for i in range(batch.num_rows):
                words = _WORDS.findall(batch.column("_text")[i].as_py())
                sizes.append(len(words))
                totals.append(sum(map(count, words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(totals, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts(documents(spark, tables_dir), vocabulary())
