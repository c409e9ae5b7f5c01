"""Personal data by bootstrapped patterns.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual form are the seeds.
The words before them are candidate patterns ("call me at"), and every other string that looks
like an identifier in the same place is a candidate instance.  Patterns and instances form a
graph: a pattern is as good as the share of known data among all its uses in the corpus, a new
instance as good as its best pattern, and this again decides how good patterns are.  After a few
rounds, the sure patterns name the identifiers found behind them.

Rules for the usual forms take time linear in the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annexa.llm.common import documents, stored, whole_text

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 3  # different known instances that make a context a pattern
SURE = 0.7
ROUNDS = 4
MIN_DIGITS = 5
LONGEST_WORD = 40
PATTERNS_AT_ONCE = 200_000

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
_MARK = re.compile("[0-9@]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_EDGES = " \t\n.,;:!?\"'`*#$%&|<>=[]{}_/-"

SPAN = "struct<kind: int, start: int, end: int>"
MENTION = "struct<kind: int, start: int, end: int, instance: string, contexts: array<string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses; each has one @, so the search goes from one to the next."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def usual_forms(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the personal data of usual form, by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
                found.append((1, *m.span()))
        for m in _DIGIT_GROUPS.finditer(text):
            if m.end() - m.start() >= 13:
                digits = _NOT_DIGIT.sub("", m[0])
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def identifier_like(text: str) -> Iterator[tuple[int, int]]:
    """Spans of strings that hold an @ or five digits: words, or groups of digits one space apart."""
    at, size = 0, len(text)
    open_start = open_end = -1

    def trimmed(start: int, end: int) -> Iterator[tuple[int, int]]:
        whole = text[start:end]
        start += len(whole) - len(whole.lstrip(_EDGES))
        end -= len(whole) - len(whole.rstrip(_EDGES))
        if "@" in text[start + 1:end - 1] or len(_NOT_DIGIT.sub("", text[start:end])) >= MIN_DIGITS:
            yield start, end

    while m := _MARK.search(text, at):
        start = max(text.rfind(c, at, m.start()) for c in " \t\n\v\f\r") + 1 or at
        gap = _SPACE.search(text, m.end())
        end = gap.start() if gap else size
        if open_end >= 0 and start == open_end + 1 and text[open_end] == " " and "@" not in text[open_start:end]:
            open_end = end
        else:
            if open_end >= 0:
                yield from trimmed(open_start, open_end)
            open_start, open_end = start, end
        at = end
    if open_end >= 0:
        yield from trimmed(open_start, open_end)


def contexts(text: str, start: int) -> list[str]:
    """The word before a place, and the two words before it, in small letters."""
    words = text[max(0, start - 2 * LONGEST_WORD - 2):start].lower().split()[-2:]
    if not words or len(words[-1]) > LONGEST_WORD or _MARK.search(words[-1]):
        return []
    return [words[-1], " ".join(words)][:len(words)]


def mentions(text: str) -> tuple[list[dict], list[dict]]:
    """Personal data of usual form, and all strings that may be some, with their contexts."""
    known = usual_forms(text)
    taken = sorted((start, end) for _, start, end in known)
    places, k = [*known], 0
    for start, end in identifier_like(text) if _MARK.search(text) else ():
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            places.append((-1, start, end))
    return ([{"kind": k, "start": s, "end": e} for k, s, e in known],
            [{"kind": k, "start": s, "end": e, "instance": text[s:e].lower(), "contexts": contexts(text, s)}
             for k, s, e in places])


def scanned(docs: DataFrame) -> DataFrame:
    """_row, doc_id, known (spans of usual form) and mentions of every row of ``docs``."""
    kind = f"_row long, doc_id long, known array<{SPAN}>, mentions array<{MENTION}>"
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mentions(t.as_py()) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id"), pa.array([f[0] for f in found], schema.field("known").type),
                 pa.array([f[1] for f in found], schema.field("mentions").type)], schema=schema)

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
                       whole_text().alias("_text"))
    return rows.mapInArrow(run, kind)


def plain_uses(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """context and plain: how often each of ``patterns`` (context) stands before a word that is
    no identifier, in all texts.  Patterns reach the tasks in blocks of bounded size."""
    spark, n = docs.sparkSession, patterns.count()
    blocks = -(-n // PATTERNS_AT_ONCE)
    total = spark.createDataFrame([], "context string, plain long")
    for block in range(blocks):
        part = patterns.where(F.pmod(F.xxhash64("context"), F.lit(blocks)) == block)
        wanted = spark.sparkContext.broadcast({r["context"] for r in part.collect()})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wants, uses = wanted.value.__contains__, Counter()
            for batch in batches:
                for text in batch.column("_text"):
                    text = text.as_py().lower()
                    words = text.split()
                    pairs = [" ".join(p) for p in zip(words, words[1:-1])]
                    uses.update(filter(wants, words[:-1]))
                    uses.update(filter(wants, pairs))
                    if _MARK.search(text):
                        before_marks = [i for i, word in enumerate(words[1:]) if _MARK.search(word)]
                        uses.subtract(filter(wants, [words[i] for i in before_marks]))
                        uses.subtract(filter(wants, [pairs[i - 1] for i in before_marks if i]))
            yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())],
                                             names=["context", "plain"])

        found = docs.select(whole_text().alias("_text")).mapInArrow(run, "context string, plain long")
        total = total.unionByName(found)
    return total.groupBy("context").agg(F.sum("plain").alias("plain"))


def _per_kind(value) -> list[Column]:
    return [value(k).alias(name) for k, name in enumerate(KINDS)]


def sure_patterns(docs: DataFrame, found: DataFrame, min_seeds: int = MIN_SEEDS, sure: float = SURE,
                  rounds: int = ROUNDS) -> DataFrame:
    """context, and for each kind how surely what follows it is of that kind; only patterns that
    are sure of one."""
    uses = stored(found.select(F.explode("mentions").alias("m"))
                  .select(F.explode("m.contexts").alias("context"), "m.instance", "m.kind")
                  .groupBy("context", "instance", "kind").agg(F.count("*").alias("n")), "personal-data-uses")
    seeded = (uses.where("kind >= 0").groupBy("context", "kind").agg(F.count("*").alias("seeds"))
              .where(F.col("seeds") >= min_seeds).select("context").distinct())
    seeded = stored(seeded, "personal-data-patterns")
    plain = stored(plain_uses(docs, seeded), "personal-data-plain-uses")
    graph = stored(uses.join(seeded, "context"), "personal-data-graph")

    known = graph.where("kind >= 0").groupBy("context").agg(
        *_per_kind(lambda k: F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("double")))
    known = seeded.join(known, "context").join(plain, "context", "left").fillna(0, ["plain"])
    known = stored(known, "personal-data-known")
    unseen = graph.where("kind < 0").select("context", "instance", "n")
    # An address can only be an e-mail address, a number only one of the other kinds.
    address = F.contains(F.col("instance"), F.lit("@"))

    def confidence(counts: DataFrame) -> DataFrame:
        everything = sum((F.col(k) for k in KINDS), F.col("plain"))
        return stored(counts.select("context", *[(F.col(k) / F.greatest(everything, F.lit(1))).alias(k) for k in KINDS]),
                      "personal-data-confidence")

    patterns = confidence(known)
    for _ in range(rounds if not unseen.isEmpty() else 0):
        instances = unseen.join(patterns, "context").groupBy("instance").agg(
            *_per_kind(lambda k: F.max(F.when(address == (k == 0), F.col(KINDS[k])).otherwise(0.0))))
        gained = unseen.join(instances, "instance").groupBy("context").agg(
            *[F.sum(F.col("n") * F.col(k)).alias(f"_{k}") for k in KINDS])
        both = known.join(gained, "context", "left")
        patterns = confidence(both.select("context", "plain", *[
            (F.col(k) + F.coalesce(F.col(f"_{k}"), F.lit(0.0))).alias(k) for k in KINDS]))
    return patterns.where(F.greatest(*KINDS) >= sure)


def personal_data(docs: DataFrame, min_seeds: int = MIN_SEEDS, sure: float = SURE, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, known and found of every row of ``docs`` (doc_id, text): the spans of usual form, and
    those that patterns add; both by kind (a number in ``KINDS``), then start, in code points.

    Spans of ``found`` never overlap those of ``known``.  Missing and empty texts have no spans.
    Rows that repeat a doc_id are judged one by one.  An empty table gives no rows, and other columns
    don't matter."""
    rows = stored(scanned(docs), "personal-data-mentions")
    patterns = sure_patterns(docs, rows, min_seeds, sure, rounds)
    unseen = (rows.select("_row", F.explode("mentions").alias("m")).where("m.kind < 0")
              .select("_row", "m.start", "m.end", F.contains("m.instance", F.lit("@")).alias("_address"),
                      F.explode("m.contexts").alias("context")))
    best = F.greatest(*[F.struct(F.when(F.col("_address") == (k == 0), F.col(name)).otherwise(0.0).alias("score"),
                                 F.lit(-k).alias("kind")) for k, name in enumerate(KINDS)])
    new = (unseen.join(patterns, "context").withColumn("best", best).where(F.col("best.score") >= sure)
           .groupBy("_row", "start", "end").agg((-F.max("best")["kind"]).alias("kind"))
           .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("found")))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.select("_row", "doc_id", "known").join(new, "_row", "left").select(
        "doc_id", "known", F.coalesce("found", none).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the usual forms, and all spans."""
    def number(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_data(documents(spark, tables_dir)).select(
        "doc_id", *counts, F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("known", "found"))).alias("spans"), F.size("found").alias("n_found"))
