"""Workbooks as a Spark data source: ``spark.read.format("annex_workbooks").load(folder)``.

Gives the sheet-row table ``(path, sheet, row_idx, cells)`` straight from a folder.  Tasks read only
the parts of a workbook that they need: conditions on path, sheet and row number reach the source,
so other sheets stay unread, and reading stops behind the last row asked for.  A large workbook is
dealt out sheet by sheet, small ones are put together, so that tasks are alike in size.

Files are opened through Arrow's file systems (local, hdfs, s3, gs, abfs).  Spark hands conditions
over when ``spark.sql.python.filterPushdown.enabled`` is set, as in sessions of this library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import takewhile

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
)

from annexa.sources import xlsx

FORMAT = "annex_workbooks"
SCHEMA = "path string, sheet string, row_idx int, cells array<string>"
ARROW_SCHEMA = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_idx", pa.int32()), ("cells", pa.list_(pa.string()))])
SPLIT_BYTES = 32 << 20
BATCH_ROWS = 20_000


@dataclass
class Piece:
    """A workbook, or some of its sheets by position, and their size."""

    path: str
    sheets: tuple[int, ...] | None
    size: int


class Share(InputPartition):
    """What one task reads."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = pieces


def balanced(pieces: list[Piece], split_bytes: int) -> list[Share]:
    """``pieces`` in order, put together up to ``split_bytes``; a larger one stands alone."""
    shares, size = [], split_bytes
    for piece in pieces:
        if size + piece.size > split_bytes:
            shares.append(Share([]))
            size = 0
        shares[-1].pieces.append(piece)
        size += piece.size
    return shares


class WorkbookReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.glob = options.get("glob", "*.xls*")
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.only: dict[str, set[str]] = {}
        self.rows = range(xlsx.MAX_ROWS)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(f.attribute) == 1 else None
            if column in ("path", "sheet") and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.only[column] = self.only.get(column, values) & values
            elif column == "row_idx" and isinstance(f, (EqualTo, LessThan, LessThanOrEqual, GreaterThan, GreaterThanOrEqual)):
                low = f.value + isinstance(f, GreaterThan) if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)) else 0
                end = f.value + (not isinstance(f, LessThan)) if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)) else xlsx.MAX_ROWS
                self.rows = range(max(self.rows.start, low), min(self.rows.stop, end))
            elif not (isinstance(f, IsNotNull) and column in ("path", "sheet", "row_idx")):
                yield f

    def _asked(self, column: str, value: str) -> bool:
        return column not in self.only or value in self.only[column]

    def _store(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if ":" not in self.folder.partition("/")[0]:
            return pyarrow.fs.LocalFileSystem(), self.folder.rstrip("/")
        fs, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        return fs, root.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        fs, root = self._store()
        pieces = []
        for info in sorted(fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            path = info.path[len(root) + 1:]
            if not info.is_file or not info.size or not fnmatchcase(info.base_name, self.glob) or not self._asked("path", path):
                continue
            if info.size <= self.split_bytes:
                pieces.append(Piece(path, None, info.size))
                continue
            with fs.open_input_file(info.path) as file:
                book = xlsx.open_workbook(file)
                for pos, name, part in (xlsx.sheet_list(book) if book else None) or ():
                    if part in book.namelist() and self._asked("sheet", name):
                        pieces.append(Piece(path, (pos,), book.getinfo(part).compress_size))
        return balanced(pieces, self.split_bytes)

    def read(self, share: Share) -> Iterator[pa.RecordBatch]:
        fs, root = self._store()
        for piece in share.pieces:
            with fs.open_input_file(f"{root}/{piece.path}") as file:
                parts = xlsx.workbook_parts(file)
                if parts is None:
                    continue
                book, sheets, *formats = parts
                for pos, name, part in sheets:
                    if part not in book.namelist() or not self._asked("sheet", name) or piece.sheets and pos not in piece.sheets:
                        continue
                    try:
                        found = takewhile(lambda row: row[0] < self.rows.stop, xlsx.sheet_rows(book, part, *formats))
                        rows = [row for row in found if row[0] >= self.rows.start]
                    except xlsx.READ_ERRORS:
                        continue
                    for at in range(0, len(rows), BATCH_ROWS):
                        numbers, cells = zip(*rows[at:at + BATCH_ROWS])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([piece.path] * len(cells)), pa.array([name] * len(cells)), pa.array(numbers, pa.int32()),
                             pa.array(cells, ARROW_SCHEMA.field("cells").type)], schema=ARROW_SCHEMA)


class WorkbookSource(DataSource):
    """Options: ``path`` (the folder), ``glob`` and ``splitBytes``, the size above which a workbook is
    dealt out by sheets."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options)


def read_workbooks(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """The sheet rows of all workbooks below ``folder``.  Files that can't be read give no rows, nor do
    sheets damaged before the last row asked for."""
    spark.dataSource.register(WorkbookSource)
    return spark.read.format(FORMAT).options(**options).load(folder)
