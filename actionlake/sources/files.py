"""Text, CSV, JSON-lines and Parquet readers and writers.

Readers are lazy file relations: Catalyst prunes columns and pushes filters into
Parquet scans, and splits large files into ``spark.sql.files.maxPartitionBytes``
pieces.  Writers fail when the target exists unless told otherwise, so a rerun
never silently mixes old and new part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_text(spark: SparkSession, path: str, line_sep: str | None = "\n", recursive: bool = True) -> DataFrame:
    """One ``value`` row per line of a file, or of every file under a folder.

    With the default ``line_sep`` only ``\\n`` ends a line, so a carriage return
    inside a line survives a write-and-read round trip.  ``recursive`` reads
    files in sub-folders too, without turning folder names into columns.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.text(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column frame as part files of lines; fails if ``path`` exists."""
    df.write.mode(mode).option("lineSep", "\n").text(path)


# Outer spaces belong to the values.
_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Quoted CSV with a header.  Without a schema every column is text.

    Values keep leading zeros; a quoted empty field and a missing field both
    read as null.
    """
    reader = spark.read.options(**_CSV).option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header CSV with every non-null value quoted, ``""`` for an empty string and nothing for null."""
    (
        df.write.mode(mode)
        .options(**_CSV)
        .option("lineSep", "\n")
        .option("quoteAll", True)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines.  Without a schema it is inferred: columns sorted by name, integers as bigint.

    Inference is a full pass over the input; a schema saves it.  Malformed lines are kept in
    ``_corrupt_record`` rather than failing the read.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one object per row; null fields are left out."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Parquet table, optionally partitioned by ``partition_by`` columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
