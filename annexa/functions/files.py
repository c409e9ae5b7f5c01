"""File name and content helpers for the raw landing folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annexa.functions.text import col_of


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(col_of(path), "/", -1)


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob (``*``, ``?``) into an anchored, case-sensitive regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def name_matches(path: Column | str, glob: str) -> Column:
    """True when the base name of ``path`` matches ``glob`` case-sensitively."""
    return F.coalesce(base_name(path).rlike(glob_to_regex(glob)), F.lit(False))


def content_sha256(content: Column | str) -> Column:
    """Lower-case hex SHA-256 of the bytes."""
    return F.sha2(col_of(content), 256)


def iso_seconds(ts: Column | str) -> Column:
    """A timestamp as ISO text to the second, ``YYYY-MM-DDTHH:MM:SS``."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss")
