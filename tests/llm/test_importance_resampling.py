"""Importance resampling against a plain computation that builds every feature as text."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

from pyspark.sql import functions as F

from annexa.llm import importance_resampling as R
from tests.llm.test_corpus_operators import TEXTS, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(SMALL))
    texts = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(t.encode()) % R.BUCKETS for t in texts]


def expected(docs: list[tuple[int, str | None]], target: list[str | None]) -> list[tuple]:
    corpus, wanted = collections.Counter(), collections.Counter()
    rows = [(i, *features(t)) for i, t in docs]
    for _, _, found in rows:
        corpus.update(found)
    for text in target:
        wanted.update(features(text)[1])
    big, small = corpus.total() + R.BUCKETS, wanted.total() + R.BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * big / ((corpus[b] + 1) * small))) for b in range(R.BUCKETS)]
    out = []
    for i, n, found in rows:
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    enough = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(enough[:25 * len(enough) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


def test_resampling_matches_plain_computation(spark):
    docs = [*enumerate(TEXTS), (6, TEXTS[6]), (90, "a" * 70_000 + " b"), *((100 + i, prose(30)) for i in range(40))]
    target = [prose(50), None, "", "É à ñ 日本語", prose(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")).withColumn("key", F.lit(1))
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, R.resampled(frame, wanted).collect()), key=str) == expected(docs, target)
    assert sorted(map(tuple, R.resampled(frame, wanted.limit(0)).collect()), key=str) == expected(docs, [])
    assert R.resampled(frame.limit(0), wanted).count() == 0


def test_a_missing_id_is_drawn_like_any_other(spark):
    docs = spark.createDataFrame([(None, prose(30))] * 4, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in R.resampled(docs, docs).collect()) == [0, 0, 0, 1]
