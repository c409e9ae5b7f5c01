"""Every license's notices in invented prose, and texts that name none."""

from __future__ import annotations

import pytest

from annexa.llm import license_scan as L
from tests.llm.test_corpus_operators import prose


@pytest.mark.parametrize("name", L.TEMPLATES)
def test_every_notice_names_its_license(name):
    short = [f"{lead} the {n}." for n in L.NAMES[name] for lead in L.LEADS]
    for notice in [*L.TEMPLATES[name], *short]:
        for text in (notice, f"{prose(300)} {notice} {prose(300)}", f"{prose(20)}\n{notice.upper()}\n{prose(20)}"):
            assert [f[2] for f in L.notices(text)] == [name], (notice, text[:80])


@pytest.mark.parametrize("name", L.TEMPLATES)
def test_the_best_template_is_the_license_itself(name):
    for notice in L.TEMPLATES[name]:
        saved = L.savings(notice)
        # Licenses that share sentences save nearly the same; their wording then tells them apart.
        assert saved[name][0] >= 0.95 * max(n for n, _ in saved.values())


@pytest.mark.parametrize("text", [
    "This code is not released under the MIT License.", "It isn't licensed under CC BY 4.0, sadly.",
    "Never distributed under the terms of the GNU General Public License, version 3.", "The license of the driver expired.",
    "This work is licensed under a Creative Commons Attribution-Whatever 4.0 International License.",
    "Licensed under the Apache License, Version 1.1.", "I hereby license nothing to anyone."])
def test_texts_without_a_notice(text):
    assert not L.notices(text) and not L.notices(f"{prose(50)}. {text} {prose(50)}")
