"""CSV export and re-read, and audits of landed files.

CSV is read with an explicit schema, never inferred: inference is how zip
prefixes lose their leading zeros.  Quoting and multi-line parsing are on,
so commas, quotes and line breaks inside values survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL is written as an empty unquoted field and the empty string as ``""``.
# On read, the NULL marker is a value that cannot occur in text, so only the
# unquoted empty field becomes NULL while ``""`` stays an empty string.
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV folder.

    Quotes are doubled inside quoted values and surrounding white space is
    kept, so every value (commas, quotes, line breaks) reads back as written.
    """
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a header CSV folder with declared types.

    The schema is applied by position and the header line is skipped, so a
    byte-order mark at the start of a file never becomes part of a column name.
    """
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "true")
            .option("quote", '"').option("escape", '"').option("multiLine", "true")
            .option("nullValue", _NULL_MARKER).option("encoding", "UTF-8").csv(path))


def file_verdicts(files: DataFrame, expected_ext: str = ".csv") -> DataFrame:
    """``path``, ``length`` and ``verdict`` of files given with their ``content``, one a row."""
    text = F.col("content").cast("string")
    first_line = F.regexp_extract(text, r"^([^\r\n]*)", 1)
    header = F.regexp_replace(first_line, "^﻿", "")
    verdict = (F.when(~F.lower(F.col("path")).endswith(expected_ext.lower()), F.lit("wrong_extension"))
               .when(F.coalesce(F.col("length"), F.lit(0)) == 0, F.lit("zero_bytes"))
               .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
               .when(F.trim(header) == "", F.lit("blank_header"))
               .otherwise(F.lit("ok")))
    return files.select("path", F.coalesce("length", F.lit(0)).alias("length"), verdict.alias("verdict"))


def audit_files(spark: SparkSession, path_glob: str, expected_ext: str = ".csv",
                manifest: DataFrame | None = None) -> DataFrame:
    """One verdict per landed file, first failure wins.

    ``wrong_extension``, ``zero_bytes``, ``bad_utf8``, ``blank_header`` or
    ``ok``.  Files are read with the ``binaryFile`` source on the executors;
    only path, length and verdict come back.  Spark skips zero-byte files, so
    an optional ``manifest`` (column ``path``) of expected files is
    left-joined to report them; no file at all is an error.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path_glob)
             .select("path", "length", "content"))
    if manifest is not None:
        files = manifest.select("path").join(files, "path", "left")
    out = file_verdicts(files, expected_ext)
    if out.isEmpty():
        raise FileNotFoundError(f"no landed files under {path_glob}")
    return out.orderBy("path")
