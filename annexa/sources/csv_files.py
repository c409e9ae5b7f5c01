"""Tidy CSV files: writing them as the project's exports, and reading exports back.

Writing uses Spark's CSV sink (a folder of part files, each with the header).  Reading
starts from a table of whole file bodies (``path, body``): each body is cut into records
by a small tokenizer that runs inside ``mapInArrow`` on the executor holding the file, so
no file is shuffled; typing and validation of the fields are Spark expressions.

The dialect: one leading byte-order mark dropped; lines end at LF with a CR before it
dropped; empty lines skipped; the first line is the header; fields split at commas; a
field starting with a double quote runs to its closing quote, two quotes inside standing
for one, line breaks inside belonging to the field; nothing is trimmed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annexa.functions.text import NUMERIC_PATTERN, WHITESPACE_CLASS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

TIDY_HEADER = ("date", "value", "indicator", "source", "unit", "frequency")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("well_formed", T.BooleanType()),
    ]
)

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (kept even when ``df`` is empty)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_field(c) -> F.Column:
    """A value as a field of the tidy CSV dialect: empty for null; quoted (quotes doubled)
    when it holds a comma, a quote, a line break or leading or trailing white space."""
    text = F.col(c) if isinstance(c, str) else c
    needs_quotes = text.rlike(f'[,"\r\n]|^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def tidy_csv_lines(df: DataFrame) -> DataFrame:
    """Each tidy row as one CSV line (column ``value``); dates as ``YYYY-MM-DD``."""
    fields = []
    for name in TIDY_HEADER:
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.DateType):
            fields.append(F.coalesce(F.date_format(name, "yyyy-MM-dd"), F.lit("")))
        else:
            fields.append(csv_field(F.col(name).cast("string")))
    return df.select(F.concat_ws(",", *fields).alias("value"))


def _with_header(batches, header: str):
    schema = pa.schema([("value", pa.string())])
    yield pa.RecordBatch.from_pydict({"value": [header]}, schema=schema)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0)], schema=schema)


def write_tidy_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the tidy columns as CSV files in the project's dialect.

    Lines are formatted with Spark expressions; a pass over each partition's Arrow
    batches puts the header first in every part file (an empty table still gets one).
    """
    lines = tidy_csv_lines(df)
    if lines.rdd.getNumPartitions() == 0:
        lines = lines.sparkSession.createDataFrame([], "value string").repartition(1)
    header = ",".join(TIDY_HEADER)
    with_header = lines.mapInArrow(lambda it: _with_header(it, header), "value string")
    with_header.write.mode("overwrite").text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_WRITE_OPTIONS).option("multiLine", "true").csv(path)


def split_records(text: str):
    """Yield ``(line_no, raw, fields, well_formed)`` for every non-empty record of a body.

    ``line_no`` is the 1-based line where the record starts; ``raw`` its text without the
    line end; ``well_formed`` is false when a quote is never closed or text follows a
    closing quote.  The header is included; callers skip it.
    """
    if text.startswith("\ufeff"):
        text = text[1:]
    n = len(text)

    def record_end(i: int) -> int:
        """Length of the line end at ``i``, 0 when there is none."""
        return 1 if text.startswith("\n", i) else 2 if text.startswith("\r\n", i) else 0

    i = 0
    line = 1
    while i < n:
        if record_end(i):
            i += record_end(i)
            line += 1
            continue
        start, start_line = i, line
        fields: list[str] = []
        ok = True
        while True:
            if i < n and text[i] == '"':
                i += 1
                parts = []
                closed = False
                while True:
                    k = text.find('"', i)
                    if k < 0:
                        parts.append(text[i:])
                        i = n
                        break
                    parts.append(text[i:k])
                    if k + 1 < n and text[k + 1] == '"':
                        parts.append('"')
                        i = k + 2
                        continue
                    i = k + 1
                    closed = True
                    break
                fields.append("".join(parts))
                if not closed:
                    ok = False
                    break
                if i < n and text[i] != "," and not record_end(i):
                    ok = False
                    k = text.find("\n", i)
                    i = n if k < 0 else k - (text[k - 1] == "\r")
            else:
                comma = text.find(",", i)
                newline = text.find("\n", i)
                ends = [e for e in (comma, newline) if e >= 0]
                j = min(ends) if ends else n
                if j == newline and text[j - 1:j] == "\r" and j > i:
                    j -= 1
                fields.append(text[i:j])
                i = j
            if i >= n or record_end(i):
                break
            i += 1  # the comma; a comma at the very end opens one more empty field
            if i >= n:
                fields.append("")
                break
        raw = text[start:i]
        line = start_line + raw.count("\n")
        yield start_line, raw, fields, ok
        if i < n:
            i += record_end(i)
            line += 1


def _tokenize_batches(batches, out_schema: pa.Schema, chunk: int = 20_000):
    for batch in batches:
        paths = batch.column(0).to_pylist()
        bodies = batch.column(1).to_pylist()
        cols: dict[str, list] = {"path": [], "line_no": [], "line": [], "fields": [], "well_formed": []}
        for path, body in zip(paths, bodies):
            if body is None:
                continue
            header_seen = False
            for line_no, raw, fields, ok in split_records(body):
                if not header_seen:
                    header_seen = True
                    continue
                cols["path"].append(path)
                cols["line_no"].append(line_no)
                cols["line"].append(raw)
                cols["fields"].append(fields)
                cols["well_formed"].append(ok)
                if len(cols["path"]) >= chunk:
                    yield pa.RecordBatch.from_pydict(cols, schema=out_schema)
                    cols = {k: [] for k in cols}
        if cols["path"]:
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)


def csv_records(exports: DataFrame) -> DataFrame:
    """Data records of every CSV body: path, line_no, line, fields, well_formed."""
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(RECORD_SCHEMA)
    return exports.select("path", "body").mapInArrow(
        lambda it: _tokenize_batches(it, out_schema), RECORD_SCHEMA
    )


def _reason(records: DataFrame) -> DataFrame:
    f = F.col("fields")
    date_txt, value_txt = F.get(f, 0), F.get(f, 1)
    date_ok = (date_txt == "") | (
        date_txt.rlike(DATE_TEXT_PATTERN) & F.try_to_date(F.substring(date_txt, 1, 10), "yyyy-MM-dd").isNotNull()
    )
    value_ok = (value_txt == "") | value_txt.rlike(NUMERIC_PATTERN)
    reason = (
        F.when(~F.col("well_formed") | (F.size(f) != 6), F.lit("field_count"))
        .when(~date_ok, F.lit("bad_date"))
        .when(~value_ok, F.lit("bad_value"))
    )
    return records.withColumn("reason", reason)


def typed_rows(checked: DataFrame) -> DataFrame:
    """Valid records in the tidy schema with their lineage (path, line_no)."""
    f = F.col("fields")

    def text(i: int):
        return F.when(F.get(f, i) != "", F.get(f, i))

    return checked.where(F.col("reason").isNull()).select(
        "path",
        "line_no",
        F.try_to_date(F.substring(F.get(f, 0), 1, 10), "yyyy-MM-dd").alias("date"),
        F.when(F.get(f, 1) != "", F.get(f, 1).try_cast("double")).alias("value"),
        text(2).alias("indicator"),
        text(3).alias("source"),
        text(4).alias("unit"),
        text(5).alias("frequency"),
    )


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Records that cannot be read, with the first failing check."""
    return checked.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def checked_records(exports: DataFrame) -> DataFrame:
    """Every data record with ``reason`` null when valid, else the first failing check."""
    return _reason(csv_records(exports))


def read_tidy_csv(exports: DataFrame) -> DataFrame:
    """Valid rows of every CSV body in the tidy schema, keyed by (path, line_no)."""
    return typed_rows(checked_records(exports))


def csv_export_rejects(exports: DataFrame) -> DataFrame:
    """Quarantine of the CSV records that cannot be read."""
    return rejected_rows(checked_records(exports))


def read_csv_folder_as_bodies(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """A folder of CSV files as ``path, body`` rows, ready for :func:`read_tidy_csv`.

    Spark's file listing skips ``_SUCCESS`` markers and hidden checksum files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", F.decode("content", "UTF-8").alias("body"))
