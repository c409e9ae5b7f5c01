"""Decoding of ``.xlsx`` workbook bytes into sheet rows (Office Open XML, standard library only).

These are per-file helpers that Spark runs inside ``mapInArrow`` tasks (see
:mod:`annexa.sources.workbooks`); they never see more than one workbook at a time and
stream rows out as they are parsed.

Cell values follow what the annex readers expect: shared and inline strings exactly as
stored; numbers as integral text when whole (``2016``), else the shortest text that reads
back to the same double; date-formatted numbers as ISO dates; formulas give their cached
value; error cells and the usual missing-value words are blank.  A merged range holds its
value in the top-left cell only, as stored.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from typing import BinaryIO

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell strings read as blank: the missing-value words of common spreadsheet readers.
MISSING_WORDS = frozenset({"", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>"})

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(list(range(14, 23)) + list(range(27, 37)) + list(range(45, 48)) + list(range(50, 59)))

_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_FORMAT_NOISE = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column of a column name: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# What damaged or encrypted parts of a workbook raise.
READ_ERRORS = (zipfile.BadZipFile, ET.ParseError, KeyError, OSError, EOFError, ValueError, RuntimeError, ArithmeticError,
               zlib.error)

# The largest sheet a workbook can have; cells beyond it are damage.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384


def open_workbook(content: bytes | BinaryIO | None) -> zipfile.ZipFile | None:
    """The zip archive, from its bytes or an open file, when it holds a workbook part, else None."""
    if not content:
        return None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content)
        zf.getinfo("xl/workbook.xml")
        return zf
    except (zipfile.BadZipFile, KeyError, OSError, ValueError):
        return None


def _relationships(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    rels_path = posixpath.join(posixpath.dirname(part), "_rels", posixpath.basename(part) + ".rels")
    try:
        root = ET.fromstring(zf.read(rels_path))
    except (KeyError, ET.ParseError):
        return {}
    base = posixpath.dirname(part)
    out = {}
    for rel in root.iter(_q("Relationship", PKG_REL_NS)):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base, target))
        out[rel.get("Id", "")] = (rel.get("Type", ""), path)
    return out


def sheet_list(zf: zipfile.ZipFile) -> list[tuple[int, str, str | None]] | None:
    """(1-based position, name, worksheet part) of every sheet, in workbook order; None when
    the workbook part cannot be parsed."""
    try:
        root = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = _relationships(zf, "xl/workbook.xml")
    except READ_ERRORS:
        return None
    sheets = []
    sheets_el = root.find(_q("sheets"))
    if sheets_el is None:
        return None
    for pos, el in enumerate(sheets_el.findall(_q("sheet")), start=1):
        rid = el.get(_q("id", REL_NS))
        part = rels.get(rid, (None, None))[1] if rid else None
        sheets.append((pos, el.get("name", ""), part))
    return sheets


def _uses_1904(zf: zipfile.ZipFile) -> bool:
    try:
        root = ET.fromstring(zf.read("xl/workbook.xml"))
    except (KeyError, ET.ParseError):
        return False
    pr = root.find(_q("workbookPr"))
    return pr is not None and pr.get("date1904", "0") in ("1", "true")


def _text_of(el: ET.Element) -> str:
    """Text of a string item: its ``t`` element, or its rich-text runs joined (phonetic hints skipped)."""
    t = el.find(_q("t"))
    if t is not None:
        return t.text or ""
    return "".join((r.findtext(_q("t")) or "") for r in el.findall(_q("r")))


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    rels = _relationships(zf, "xl/workbook.xml")
    part = next((p for kind, p in rels.values() if kind.endswith("/sharedStrings")), "xl/sharedStrings.xml")
    try:
        data = zf.read(part)
    except KeyError:
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(data)):
        if el.tag == _q("si"):
            out.append(_text_of(el))
            el.clear()
    return out


def date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    rels = _relationships(zf, "xl/workbook.xml")
    part = next((p for kind, p in rels.values() if kind.endswith("/styles")), "xl/styles.xml")
    try:
        root = ET.fromstring(zf.read(part))
    except (KeyError, ET.ParseError):
        return set()
    custom = {}
    fmts = root.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts.findall(_q("numFmt")):
            custom[int(f.get("numFmtId", "-1"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is None:
        return out
    for i, xf in enumerate(xfs.findall(_q("xf"))):
        fid = int(xf.get("numFmtId", "0"))
        if fid in custom:
            if _DATE_CODE.search(_FORMAT_NOISE.sub("", custom[fid])):
                out.add(i)
        elif fid in DATE_FORMAT_IDS:
            out.add(i)
    return out


def number_text(text: str) -> str | None:
    """A stored number as text: integral without decimals, else the shortest round-trip form."""
    try:
        x = float(text)
    except ValueError:
        return None
    if x != x or x in (float("inf"), float("-inf")):
        return None
    if x.is_integer():
        return str(int(x))
    return repr(x)


def serial_date_text(text: str, epoch_1904: bool) -> str | None:
    """An Excel serial day number as an ISO date (or date and time when not a whole day)."""
    try:
        days = float(text)
    except ValueError:
        return None
    base = _dt.datetime(1904, 1, 1) if epoch_1904 else _dt.datetime(1899, 12, 30)
    if not epoch_1904 and 1 <= days < 60:
        days += 1  # day 60 is a 29 February 1900 that never was; the days before it count from 1
    try:
        moment = base + _dt.timedelta(days=days)
        if moment.microsecond >= 500_000:
            moment += _dt.timedelta(seconds=1)
    except (OverflowError, ValueError):
        return None
    moment = moment.replace(microsecond=0)
    if moment.time() == _dt.time(0):
        return moment.date().isoformat()
    return moment.isoformat()


def _cell_value(c: ET.Element, strings: list[str], dates: set[int], epoch_1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "e":
        return None
    if kind == "inlineStr":
        is_el = c.find(_q("is"))
        value = _text_of(is_el) if is_el is not None else ""
    else:
        v = c.findtext(_q("v"))
        if v is None:
            return None
        if kind == "s":
            try:
                value = strings[int(v)]
            except (ValueError, IndexError):
                return None
        elif kind in ("str", "d"):
            value = v
        elif kind == "b":
            return "True" if v.strip() in ("1", "true") else "False"
        else:
            style = c.get("s")
            if style is not None and int(style) in dates:
                return serial_date_text(v, epoch_1904)
            return number_text(v)
    return None if value in MISSING_WORDS else value


def sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str], dates: set[int],
               epoch_1904: bool = False) -> Iterator[tuple[int, list[str | None]]]:
    """(row_idx, cells) for rows 0 through the last row holding a value, blank rows included.

    ``cells`` runs through the row's last non-blank cell, blanks as None.
    """
    pending_blank = 0
    next_row = 0
    with zf.open(part) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != _q("row"):
                continue
            r_attr = el.get("r")
            row_idx = int(r_attr) - 1 if r_attr and r_attr.isdigit() else next_row
            next_row = row_idx + 1
            if row_idx >= MAX_ROWS:
                raise ValueError(f"row {next_row} of a sheet")
            values: dict[int, str] = {}
            next_col = 0
            for c in el.findall(_q("c")):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = column_index(m.group(1)) if m else next_col
                next_col = col + 1
                if col >= MAX_COLUMNS:
                    raise ValueError(f"column {next_col} of a sheet")
                value = _cell_value(c, strings, dates, epoch_1904)
                if value is not None:
                    values[col] = value
            el.clear()
            if not values:
                continue
            while pending_blank < row_idx:
                yield pending_blank, []
                pending_blank += 1
            width = max(values) + 1
            yield row_idx, [values.get(i) for i in range(width)]
            pending_blank = row_idx + 1


def workbook_parts(content: bytes | BinaryIO | None):
    """The open workbook, its sheets, shared strings, date styles and date epoch; None when any
    of them can't be read, so that every reader agrees on which files are workbooks."""
    zf = open_workbook(content)
    sheets = sheet_list(zf) if zf is not None else None
    if sheets is None:
        return None
    try:
        return zf, sheets, shared_strings(zf), date_styles(zf), _uses_1904(zf)
    except READ_ERRORS:
        return None


def decode_workbook(content: bytes | None, names: list[str] | None = None) -> tuple[str, list[tuple[int, str, list | None]]]:
    """Status (``ok``/``unreadable``) and, per sheet, (position, name, rows).

    With ``names`` only sheets so called are decoded; the others have no rows.

    ``rows`` is the sheet's list of (row_idx, cells), or None when the sheet part is
    missing or corrupt; a sheet is read whole before any of it is returned, so a broken
    sheet yields no rows rather than some.
    """
    parts = workbook_parts(content)
    if parts is None:
        return "unreadable", []
    zf, sheets, strings, dates, epoch = parts
    out = []
    for pos, name, part in sheets:
        rows = None
        if names is not None and name not in names:
            rows = []
        elif part is not None and part in zf.namelist():
            try:
                rows = list(sheet_rows(zf, part, strings, dates, epoch))
            except READ_ERRORS:
                rows = None
        out.append((pos, name, rows))
    return "ok", out
