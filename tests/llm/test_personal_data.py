"""Personal data against plain regular expressions, and patterns that find other forms.
All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from annexa.llm import personal_data as P

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_regex(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_usual_forms_match_the_regular_expressions():
    rnd = random.Random(3)
    parts = ["1", "2", "1.2", "00", ".", "@", "a", "b-", "+", " ", "-", "(", "555", "4111111111111111", "_", "é", "x.y", "@c.d", "\n"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 14)))
        assert [(P.KINDS[k], s, e) for k, s, e in P.usual_forms(text)] == by_regex(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1 " * 500_000, "@" * 500_000, "+1(" * 300_000, "a@" * 300_000, "1." * 500_000):
        P.mentions(text)


ROWS = ([f"Number {i % 3} on the list. Please call me at +1 ({200 + i}) 555-0{100 + i} any time." for i in range(40)]
        + [f"Please call me at 555 0{100 + i} today. The order 77{i}123 has left." for i in range(20)]
        + [None, "", "Nobody is at home.", "Write to jane@mail.example.com from 10.0.0.1", "x" * 50_000])


def test_patterns_find_other_forms(spark):
    docs = spark.createDataFrame([*enumerate(ROWS), (3, ROWS[3])], "doc_id long, text string").withColumn("known", F.lit(1))
    got = P.personal_data(docs).select("doc_id", P.span_text(F.col("known")), P.span_text(F.col("found"))).collect()
    assert len(got) == len(ROWS) + 1
    for i, known, found in got:
        text = ROWS[i] or ""
        assert known == ",".join(":".join(map(str, s)) for s in by_regex(text))
        number = re.search(r"at (555 [0-9]+)", text)
        assert found == (f"phone:{number.start(1)}:{number.end(1)}" if number else "")


def test_no_patterns_without_seeds(spark):
    docs = spark.createDataFrame(enumerate(ROWS[40:]), "doc_id long, text string")
    assert P.personal_data(docs).where(F.size("found") > 0).count() == 0
    assert P.personal_data(docs.limit(0)).count() == 0
