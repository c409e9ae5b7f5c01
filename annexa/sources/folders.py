"""Landing folders as tables of files, with the files that Spark's own listing leaves out.

Spark reads a folder's files in parallel, but skips empty ones and names that start with ``_`` or
``.``.  An audit of what landed must show these too.  They are few, so the driver finds them by
listing each directory in one call; hidden files are copied under plain names and then read like
all others.  Everything goes through Hadoop's file API, so any store that Spark reads will do.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modified_at timestamp, length long, content binary"
# Hadoop's text form of a file status; the fields after the path hold no free text up to the time.
_STATUS = re.compile(r"path=(.*); isDirectory=(true|false);(?: length=([0-9]+);.*?)? modification_time=([0-9]+);", re.DOTALL)


class Listed(NamedTuple):
    path: str
    length: int
    modified: dt.datetime


class NoInputFiles(RuntimeError):
    """Raised when no raw file matches the workbook glob."""


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path).toString().rstrip("/")


def list_files(spark: SparkSession, folder: str) -> Iterator[Listed]:
    """Every file below ``folder``, hidden and empty ones included, one directory at a time."""
    fs, root = _file_system(spark, folder)
    jvm, pending = spark._jvm, [root]
    while pending:
        found = fs.listStatusIterator(jvm.org.apache.hadoop.fs.Path(pending.pop()))
        found = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(found)
        # Names can't hold the character 0.
        for status in filter(None, jvm.org.apache.commons.lang3.StringUtils.join(found, "\0").split("\0")):
            name, directory, length, modified = _STATUS.search(status).groups()
            if directory == "true":
                pending.append(name)
            else:
                yield Listed(name, int(length), dt.datetime.fromtimestamp(int(modified) / 1000, dt.timezone.utc))


def _skipped_by_spark(relative: str) -> bool:
    return any(part.startswith(".") or part.startswith("_") and "=" not in part or part.endswith("._COPYING_")
               for part in relative.split("/"))


def read_folder(spark: SparkSession, folder: str, glob: str, staging: str) -> DataFrame:
    """path (below ``folder``), modified_at, length and content of every file whose base name matches
    ``glob``.  ``staging`` receives copies of hidden files."""
    fs, root = _file_system(spark, folder)
    conf, jvm = spark._jsc.hadoopConfiguration(), spark._jvm
    below = F.substring("path", len(root) + 2, 2 ** 31 - 1)
    visible = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
               .load(root).select(below.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content"))

    empty, copied = [], []
    for file in list_files(spark, folder):
        name = file.path[len(root) + 1:]
        if not fnmatchcase(name.rpartition("/")[2], glob):
            continue
        if not file.length:
            empty.append((name, file.modified, 0, bytearray()))
        elif _skipped_by_spark(name):
            copy = jvm.org.apache.hadoop.fs.Path(f"{staging}/file{len(copied)}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jvm.org.apache.hadoop.fs.Path(file.path), copy.getFileSystem(conf), copy, False, conf)
            copied.append((f"file{len(copied)}", name, file.modified))
    found = visible.unionByName(spark.createDataFrame(empty, FILE_SCHEMA)) if empty else visible
    if copied:
        names = F.broadcast(spark.createDataFrame(copied, "copy string, name string, modified timestamp"))
        hidden = spark.read.format("binaryFile").load(staging).join(names, F.substring_index("path", "/", -1) == F.col("copy"))
        found = found.unionByName(hidden.select(F.col("name").alias("path"), F.col("modified").alias("modified_at"), "length", "content"))
    return found
