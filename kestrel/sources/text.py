"""Text-file sources and sinks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.accesslog import strip_one_cr

# Scheme and authority of a file URI ("file:", "file://", "hdfs://host:port").
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Fully qualified, percent-encoded URI of ``path`` on its file system.

    This is the form in which Spark reports the files it reads
    (``_metadata.file_path``), so it can be used to cut their paths.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().toString()


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per physical line of every file under ``folder``.

    Columns: ``log_file`` (the file's path relative to ``folder``) and ``line``
    without its terminator.  Only LF splits lines, so a CRLF line arrives with
    its CR, which is then removed; empty lines are rows.  Files are split into
    ranges by Spark's text reader, so one large file is read by many tasks.
    """
    prefix = re.sub(_SCHEME_AUTHORITY, "", qualified_uri(spark, folder)).rstrip("/") + "/"
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(F.col("value"), F.col("_metadata.file_path").alias("file_path"))
    )
    raw_path = F.regexp_replace(F.col("file_path"), _SCHEME_AUTHORITY, "")
    encoded = F.when(
        F.startswith(raw_path, F.lit(prefix)), raw_path.substr(F.lit(len(prefix) + 1), F.length(raw_path))
    ).otherwise(raw_path)
    # Paths arrive percent-encoded; a literal '+' is kept as such.
    relative = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return raw.select(relative.alias("log_file"), strip_one_cr(F.col("value")).alias("line"))


def write_pairs_text(pairs: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write (key,value) pairs as ``(key,value)`` text lines; a null key prints ``null``.

    The default mode refuses to overwrite an existing folder.
    """
    text = F.format_string(
        "(%s,%s)", F.coalesce(F.col(key).cast("string"), F.lit("null")), F.col(value).cast("string")
    )
    pairs.select(text.alias("value")).write.mode(mode).text(path)
