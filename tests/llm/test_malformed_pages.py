"""Pages with markup errors, made up for the tests."""

from __future__ import annotations

import pytest

from annexa.llm.main_text import page_blocks


@pytest.mark.parametrize("html,text", [
    ("<p>One<![foo[x]]><p>Two", ["One", "Two"]),
    ("<p>One<![CDATA[x]]> more", ["One more"]),
    ("<table><tr><td class=menu>Home<td>Article text", ["Article text"]),
    ("<table><tr><td>Article text<tr><th class=nav>Home</table><p>More", ["Article text", "More"]),
    ("<p class=related>See also<div>Article text</div>", ["Article text"]),
    ("<dl><dt class=menu>Home<dd>Article text</dl>", ["Article text"]),
    ("<ul><li>One<ul><li>Two</ul><li>Three</ul>", ["One", "Two", "Three"]),
    ("<p>One<!", None), ("<p>One</", None), ("&#xFFFFFFFF; <a href='>x", None), ("<" * 1000, None), ("<div>" * 3000 + "deep", ["deep"]),
])
def test_any_markup_is_survived(html, text):
    found = [t for _, _, t in page_blocks(html)]
    assert text is None or found == text
