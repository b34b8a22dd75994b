"""Text jobs: tokenising, word counts and text-file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actionlake.operators import text as tx
from actionlake.session import work_dir
from actionlake.sources.files import read_table, read_text, write_parquet, write_text


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each text line, with its position."""
    return tx.tokenize(read_table(spark, folder, "text_lines"), keep=("path", "line_no"))


TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT path, line_no, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
    ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines)
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT path, line_no, toks, unnest(generate_series(1, len(toks))) AS pos FROM t WHERE len(toks) > 0)"""


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over the documents, each text split into lines first."""
    docs = read_table(spark, folder, "documents")
    return tx.word_count(tx.documents_to_lines(docs))


DOCUMENT_WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
    ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM l)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word"""


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Word index of all documents, written in order of words so that a look-up reads few files."""
    index = tx.search_index(read_table(spark, folder, "documents"))
    out = work_dir(spark, "search_index")
    write_parquet(index.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id"), out)
    return spark.read.schema(index.schema).parquet(out)


SEARCH_INDEX_SQL = """
WITH w AS (SELECT doc_id, unnest(string_split_regex(text, '[ \\n]+')) AS word FROM documents WHERE text IS NOT NULL),
c AS (SELECT word, doc_id, count(*)::BIGINT AS count FROM w WHERE word <> '' GROUP BY ALL)
SELECT word, doc_id, count,
  count * ln((SELECT count(*) FROM documents WHERE text IS NOT NULL) / count(*) OVER (PARTITION BY word)) AS weight FROM c"""


def word_count_files(spark: SparkSession, text_folder: str, out_path: str) -> DataFrame:
    """Count words over every line of the text files in ``text_folder``.

    The counts are written to ``out_path`` as part files of ``(word,count)``
    lines (failing if ``out_path`` exists); the lines are read back and parsed,
    so the returned frame is exactly what the files hold.
    """
    counts = tx.word_count(read_text(spark, text_folder), line_col="value")
    write_text(tx.format_word_count(counts), out_path)
    return tx.parse_word_count(read_text(spark, out_path))


def text_folder_lines(spark: SparkSession, text_folder: str) -> DataFrame:
    """One ``value`` row per line of every file in ``text_folder``."""
    return read_text(spark, text_folder)
