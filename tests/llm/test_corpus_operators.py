"""The corpus operators against plain Python on small tables with odd rows, made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import struct
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from annexa.llm import (
    byte_pairs,
    exact_dedup,
    license_scan,
    main_text,
    mixing,
    near_dedup,
    quality_rules,
    repeated_passages,
    token_counts,
)
from annexa.llm.common import remembered

rng = np.random.default_rng(7)
WORDS = [f"w{i}" for i in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


BASE = prose(300)
NEAR = BASE.replace(" ", "  ", 3).split(" ")
TEXTS = [
    None, "", " \n\t ", "one", "One", "ONE", BASE, BASE, BASE.upper(), BASE + " " + prose(10), prose(12) + " " + BASE,
    prose(40) + " " + BASE[:300], prose(25_000), "x" * 30_000, "the same line\n" * 40, "É à ñ ß 日本語 👍 é" * 3, prose(60),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated row and columns named like those that operators add."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "extra", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, source string, kept string, score double")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, none):
    low = [(t or "").encode().lower() for t in TEXTS]
    rows = [*range(len(TEXTS)), 6]
    want = sorted((i, max(j for j in rows if low[j] == low[i]), sum(low[j] == low[i] for j in rows),
                   hashlib.sha256(low[i]).hexdigest()) for i in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.exact_duplicates(none).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5_000])
def test_golomb_round_trip(n):
    values = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
    code, k = exact_dedup.golomb_encode(values)
    assert (exact_dedup.golomb_decode(code, k, len(values)) == values).all()


def shingles(text: str | None) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_shared_shingles_between_blocks(monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    left, right = ([np.unique(rng.integers(0, 90, n)).astype(np.uint64) for n in sizes] for sizes in ((1, 40, 60), (80, 3)))
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert near_dedup.shared_shingles(left, right).tolist() == expected


def test_links_that_leaders_miss(spark, monkeypatch):
    """Made-up texts of one bucket, whose blocks are cut so small that every two members meet across blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 300)
    words = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(words[:100 - i % 3] if i % 2 else words[100:200 - i % 3]) for i in range(2, 14)}
    texts[14] = "nothing like the others at all"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, _text string")
    members = spark.createDataFrame([(7, i, len(t.split()) - 4) for i, t in texts.items()],
                                    "band long, doc_id long, n_shingles long")
    none = spark.createDataFrame([], "node long, component long")
    links = near_dedup._links_across_groups(members, none, near_dedup._sets_of(members, docs))
    got = {r.node: r.component for r in near_dedup.components(links).collect()}
    assert got == {i: 3 if i % 2 else 2 for i in range(2, 14)}


def test_near_duplicates(docs, none):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_with_a_line_repeated_many_times(spark):
    texts = []
    for i in range(8):
        text = " ".join(f"t{i}w{j}" for j in range(200))
        texts += [text, text + f" {' '.join(f't{i}x{j}' for j in range(10))}" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(16)}


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 101, dtype=np.uint64), np.arange(21, 121, dtype=np.uint64)
    owner = np.repeat([0, 1], 100)
    signed = near_dedup.signatures(owner, near_dedup.mixed(np.concatenate([a, b])), np.ones(200), 2, 4096)
    assert abs((signed[0] == signed[1]).mean() - 80 / 120) < 0.04


def test_repeated_passages(docs, none):
    first: dict[bytes, int] = {}
    want = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                cut[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(data, cut) if not c)
        want[i] = (len(data), sum(cut), len(re.findall(b"\1+", bytes(cut))), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeated_passages.without_repeats(none).count() == 0


def test_refined_buckets_hold_equal_strings_only():
    parts = rng.integers(97, 99, (6, 15)).astype(np.uint8)
    around = parts[rng.integers(0, 6, (300, 5))].reshape(300, 75)
    ids = rng.integers(0, 50, 300)
    least: dict[bytes, int] = {}
    for row, i in zip(around, ids):
        for p in range(26):
            string = row[p:p + 50].tobytes()
            least[string] = min(least.get(string, i), i)
    want = [[least[row[p:p + 50].tobytes()] for p in range(26)] for row in around]
    assert repeated_passages.refined(around, ids).tolist() == want


def test_quality_counts(docs, none, spark):
    labels = spark.createDataFrame([(16, 1, 0), (16, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judged(docs, labels).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
        at = collections.defaultdict(list)
        for p in range(len(words) - 7):
            at[tuple(words[p:p + 8])].append(p)
        repeated = {q for ps in at.values() if len(ps) > 1 for p in ps for q in range(p, p + 8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judged(none, labels.limit(0)).count() == 0


def test_quality_tells_junk_from_prose(spark):
    rows = [(i, prose(200) if i % 4 else " ".join(w + "###" for w in prose(200).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(docs, labels, columns=[]).collect()}
    assert all(kept[i] == (i % 4 > 0) for i in range(200, 400))


def test_source_mix(spark, docs, none):
    rows = [(i, prose(1 + i % 50), ["a", "b", "c", None][min(3, i % 7)]) for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(many).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed_documents(many.repartition(7)).collect()))
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 3
    level = {s: w for w, s in zip([1, 2, 3, 1], ["a", "b", "c", None])}
    open_ones = set(level)
    want, left = {}, sum(sizes.values())
    while True:
        share = {s: left * level[s] / sum(level[x] for x in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ones -= full
    want |= share
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 50
    assert mixing.mixed_documents(docs).count() == len(TEXTS) + 1
    assert mixing.mixed_documents(none).count() == 0


def test_byte_pairs(docs, none):
    definition = byte_pairs.vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))
    own = byte_pairs.BytePairs(definition)
    for text in [*(t or "" for t in TEXTS), "A<|endoftext|>b ΟΔΟΣ İ\x1c’s it's 2024"]:
        want = library.encode(text, add_special_tokens=False).ids
        code, decoded = own.encode(text)
        assert code == struct.pack(f"<{len(want)}I", *want)
        assert decoded == own.decode(want) == library.decode(want, skip_special_tokens=False)
    rows = byte_pairs.encoded(docs, ["doc_id", "kept"], definition).collect()
    assert len(rows) == len(TEXTS) + 1 and all(len(r.ids) == r.n_tokens for r in rows)
    assert byte_pairs.encoded(none, ["doc_id"], definition).count() == 0


def test_token_counts(docs, none):
    definition = token_counts.vocabulary()
    counter = token_counts._counter(definition)
    letters = byte_pairs.byte_letters()
    vocab = Tokenizer.from_str(definition).get_vocab()
    greedy = models.WordPiece(vocab=vocab | {"[UNK]": len(vocab)}, unk_token="[UNK]", continuing_subword_prefix="",
                              max_input_chars_per_word=10**9)
    for word in ["a", "unbelievable", "日本語", "x" * 999, "W300,w3"]:
        assert counter.count(word) == len(greedy.tokenize("".join(letters[b] for b in (" " + word).encode())))
    got = {r.doc_id: r.n_words for r in token_counts.token_counts(docs, definition).collect()}
    assert got == {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert token_counts.token_counts(none, definition).count() == 0


def test_license_notices(spark, none):
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under the Apache License, Version 2.0.",
             "Licensed under the Apache License, Version 1.1.", "a driving licence", None, "",
             "This work is licensed under the GNU General Public License, version 3. Thanks"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line, r.license) for r in license_scan.license_notices(rows).collect()}
    assert got == {(0, 1, "MIT"), (1, 0, "Apache-2.0"), (6, 0, "GPL-3.0")}
    assert license_scan.license_notices(none).count() == 0


def test_license_notice_inside_a_long_line():
    for name in ("MIT", "Apache-2.0"):
        notice = license_scan.TEMPLATES[name][0]
        found = license_scan.notices(f"{prose(1500)} {notice} {prose(1500)}")
        assert [(f[0], f[1], f[2]) for f in found] == [(0, notice, name)]


def test_several_license_notices_on_a_line():
    text = "Released under the MIT License. Licensed under CC BY 4.0. Released under the MIT License."
    assert [f[2] for f in license_scan.notices(text)] == ["MIT", "CC-BY-4.0", "MIT"]
    text = "Licensed under either of Apache License, Version 2.0 or MIT license at your option."
    assert [f[2] for f in license_scan.notices(text)] == ["Apache-2.0", "MIT"]


def test_license_notices_over_several_lines():
    wrapped = lambda text, before="": "\n".join(before + x for x in textwrap.wrap(text, 70))
    mit = "MIT License\n\nCopyright (c) A. Writer\n\n" + wrapped(license_scan.TEMPLATES["MIT"][0])
    assert [(f[0], f[2]) for f in license_scan.notices(mit)] == [(0, "MIT"), (4, "MIT")]
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
              "option) any later version.")
    assert [f[2] for f in license_scan.notices(wrapped(header, " * "))] == ["GPL-3.0"]
    assert [f[2] for f in license_scan.notices(wrapped(header.replace("General", "Lesser General"), " * "))] == ["LGPL-3.0"]
    assert not license_scan.notices(wrapped(header.replace("General", "Library General"), " * "))
    assert [f[2] for f in license_scan.notices(wrapped(license_scan.TEMPLATES["BSD-3-Clause"][0], "# "))] == ["BSD-3-Clause"]
    assert not license_scan.notices("Many people like the MIT License.")


def test_main_text(spark):
    menu = "<div class='x1'>Home and news</div>"
    page = lambda i: f"<body>{menu}<div class='x2'><p>Story {i} &amp;\n more<p>{prose(9)} {i}</div></body>"
    article = ("<nav>n</nav><header>h</header><article><h1>T</h1><p><b>a&nbsp; b<br>c<p>d<div id='comments'>no</div>"
               "<script>'<p>'</script></article><footer>f</footer>")
    rows = [(i, f"https://h.example/{i}", page(i)) for i in range(12)] + [(90, "https://k.example/", article), (91, None, None), (92, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.main_texts(pages).collect()}
    assert got[3].text.startswith("Story 3 & more\n") and "Home" not in got[3].text
    assert got[90].text == "T\na b c\nd" and got[90].n_chars == 9
    assert got[91].text == got[92].text == ""
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_main_text_beside_a_small_article(spark):
    page = lambda i: (f"<body><div class='x1'>Home and news</div><div class='x2'>{prose(60)} {i}</div>"
                      f"<article><p class='t'>Teaser {i}</p><p class='u'>Read more here</p></article></body>")
    rows = [(i, f"https://h.example/{i}", page(i)) for i in range(12)]
    # Copies of one page: what they share is no menu.
    rows += [(i, "https://copies.example/", rows[0][2]) for i in range(20, 32)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n") for r in main_text.main_texts(pages).collect()}
    assert all(len(got[i]) == 2 and got[i][0].endswith(f" {i}") and got[i][1] == f"Teaser {i}" for i in range(12))
    assert all(len(got[i]) == 4 for i in range(20, 32))


@pytest.mark.parametrize("html, text", [
    ("<div class='content has-sidebar'><article><p>The text</article></div><div class='sidebar'>side</div>", ["The text"]),
    ("<div class='sidebar-left'><article>The text</article><div class='share'>Share</div></div><p>A longer notice", ["The text", "A longer notice"]),
    ("<form><p>The text of the page</p><label>Find</label><select><option>a</select><button>Go</button>"
     "<div class='menu'><a>Home</a></div></form>", ["The text of the page"]),
    ("<form>Find</form><p>The text</p>", ["The text"]),
    ("<article>The text</article><div id='comments'><article class='comment-body'>A longer comment</article></div>", ["The text"]),
    ("<div class='menu'><a>Home</a></div>", []),
])
def test_wrappers_that_look_like_boilerplate(html, text):
    assert [t for _, _, t in main_text.page_blocks(html)] == text


def test_only_short_words_are_remembered():
    seen = []
    task = remembered(lambda word: seen.append(word) or len(word), 10)
    assert [task(w) for w in ("a" * 64, "a" * 64, "b" * 65, "b" * 65)] == [64, 64, 65, 65]
    assert seen == ["a" * 64, "b" * 65, "b" * 65]
