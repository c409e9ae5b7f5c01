"""The raw landing folder as a table, and workbook decoding as a Spark job.

The landing folder is a table of files ``(path, modified_at, length, content)``, as
:func:`scan_raw_files` reads it from a real folder.
A workbook cannot be split, so parallelism comes from the number of files: each task
decodes the files of its input split with :mod:`annexa.sources.xlsx` and streams Arrow
batches of sheet rows out.  Spark cuts the Arrow batches handed to Python by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MB by default), so a task holds
only a few file contents at a time however many files its split has.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from annexa.functions.files import name_matches
from annexa.session import run_folder
from annexa.sources import xlsx
from annexa.sources.folders import NoInputFiles, read_folder

WORKBOOK_GLOB = "*.xls*"

# One decoded item: a file status and hash (kind "file"), a sheet of a readable workbook
# (kind "sheet", status "ok" or "unreadable") or a sheet row (kind "row").
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("status", T.StringType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("sha256", T.StringType()),
    ]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
    ]
)

def scan_raw_files(spark: SparkSession, folder: str, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """The files of a landing folder whose names match ``glob``, hidden and empty ones included,
    failing when there are none.  Paths are those below the folder."""
    files = read_folder(spark, folder, glob, run_folder(spark, "hidden-files"))
    if files.select("path").isEmpty():
        raise NoInputFiles(f"no file under {folder} matches {glob!r}")
    return files


def matching_files(files: DataFrame, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """Files whose base name matches ``glob`` (case-sensitive)."""
    return files.where(name_matches("path", glob))


def _emit(cols: dict, kind, path, status=None, pos=None, sheet=None, row_idx=None, cells=None, sha256=None):
    cols["kind"].append(kind)
    cols["path"].append(path)
    cols["status"].append(status)
    cols["sheet_pos"].append(pos)
    cols["sheet"].append(sheet)
    cols["row_idx"].append(row_idx)
    cols["cells"].append(cells)
    cols["sha256"].append(sha256)


def _decode_batches(batches, schema: pa.Schema, chunk: int = 20_000):
    names = schema.names
    cols = {n: [] for n in names}
    for batch in batches:
        paths = batch.column(0).to_pylist()
        for i, path in enumerate(paths):
            content = batch.column(1)[i].as_py()
            status, sheets = xlsx.decode_workbook(content, batch.column(2)[i].as_py() if batch.num_columns > 2 else None)
            _emit(cols, "file", path, status, sha256=hashlib.sha256(content or b"").hexdigest())
            for pos, name, rows in sheets:
                _emit(cols, "sheet", path, "ok" if rows is not None else "unreadable", pos, name)
                for row_idx, cells in rows or ():
                    _emit(cols, "row", path, None, pos, name, row_idx, cells)
                    if len(cols["kind"]) >= chunk:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols = {n: [] for n in names}
    if cols["kind"]:
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def decode_workbooks(files: DataFrame, names: str | None = None) -> DataFrame:
    """Decode every file into file statuses, sheets and sheet rows (see DECODED_SCHEMA).  With
    ``names``, a column of sheet names, only these sheets of the file have rows.

    Files are decoded in the tasks that read them: scans already split their input by
    bytes (``spark.sql.files.maxPartitionBytes``), so file contents are never shuffled.
    """
    schema = to_arrow_schema(DECODED_SCHEMA)
    columns = ["path", "content", *([names] if names else [])]
    return files.select(*columns).mapInArrow(lambda it: _decode_batches(it, schema), DECODED_SCHEMA)


def write_decoded(files: DataFrame, out: str, names: str | None = None) -> DataFrame:
    """Decode ``files`` once into a Parquet table at ``out`` and return it read back."""
    decode_workbooks(files, names).write.mode("overwrite").parquet(out)
    return files.sparkSession.read.parquet(out)


def sheet_rows_of(decoded: DataFrame) -> DataFrame:
    """The sheet-row table ``(path, sheet, row_idx, cells)`` of decoded workbooks."""
    return decoded.where(F.col("kind") == "row").select("path", "sheet", "row_idx", "cells")


def _inventory_batches(batches, schema: pa.Schema):
    for batch in batches:
        cols = {n: [] for n in schema.names}
        paths = batch.column(0).to_pylist()
        for i, path in enumerate(paths):
            parts = xlsx.workbook_parts(batch.column(1)[i].as_py())
            sheets = parts and parts[1]
            if sheets is None:
                rows = [(path, "unreadable", None, None)]
            else:
                rows = [(path, "ok", pos, name) for pos, name, _ in sheets]
            for r in rows:
                for n, v in zip(schema.names, r):
                    cols[n].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def sheet_inventory(files: DataFrame) -> DataFrame:
    """One row per sheet of each readable workbook and one ``unreadable`` row per other file.

    Only the workbook part is parsed, not the sheets.
    """
    schema = to_arrow_schema(INVENTORY_SCHEMA)
    return files.select("path", "content").mapInArrow(lambda it: _inventory_batches(it, schema), INVENTORY_SCHEMA)
