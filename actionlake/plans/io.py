"""Structured input and output jobs: JSON users, CSV through a SQL view, JDBC import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actionlake.functions.json import with_json_object
from actionlake.functions.numbers import SIGNED_DIGITS
from actionlake.schemas import BEAN_STEAL, STEAL_COLUMNS, USER
from actionlake.session import work_dir
from actionlake.sources import files
from actionlake.sources.jdbc import hex_prefix_boundaries, range_predicates, read_jdbc

# Decoding schema of a user line: ``id`` is read as text and checked afterwards;
# ``age`` is kept as a variant so a JSON number and a quoted string can be told apart.
_USER_JSON = T.StructType().add("id", "string").add("name", "string").add("age", T.VariantType())
# Variant types of a JSON integer that fits a bigint.
_JSON_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def conform_users(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(users, rejects)`` of JSON-lines user text.

    ``users`` has one ``(id int, name string, age int)`` row per line that is a
    JSON object; ``age`` accepts a number or a quoted string of digits.
    ``rejects`` holds the other lines (empty, truncated or not an object).
    """
    parsed = with_json_object(lines, value_col, _USER_JSON, "_u")
    ok = F.col("_u").isNotNull()
    age_v = F.col("_u.age")
    age_type = F.schema_of_variant(age_v)
    age_text = F.try_variant_get(age_v, "$", "string")
    age = F.when(age_type.isin(*_JSON_INTEGER_TYPES), F.try_variant_get(age_v, "$", "int")).when(
        (age_type == "STRING") & age_text.rlike("^[0-9]+\\z"), age_text.try_cast("int")
    )
    users = parsed.where(ok).select(
        F.when(F.col("_u.id").rlike(SIGNED_DIGITS), F.col("_u.id").try_cast("int")).alias("id"),
        F.col("_u.name").alias("name"),
        age.alias("age"),
    ).to(USER)
    rejects = parsed.where(~ok).select(value_col)
    return users, rejects


def user_json_typed(spark: SparkSession, folder: str) -> DataFrame:
    """User lines conformed to ``(id int, name string, age int)``; malformed lines are stored aside."""
    users, rejects = conform_users(files.read_table(spark, folder, "user_json"))
    files.write_parquet(rejects, work_dir(spark, "user_json_rejects"))
    return users


USER_JSON_TYPED_SQL = """
SELECT CASE WHEN regexp_full_match(json_extract_string(value, '$.id'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(value, '$.id') AS INTEGER) END AS id,
  json_extract_string(value, '$.name') AS name,
  CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER)
       WHEN json_type(value, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.age'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER) END AS age
FROM user_json WHERE json_valid(value) AND json_type(value) = 'OBJECT'"""


def show_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines read with an inferred schema, nested values rendered as JSON text.

    Inference sorts columns by name and reads integers as bigint; malformed lines
    appear in ``_corrupt_record``.
    """
    df = files.read_json(spark, path)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("struct", "array", "map"):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_steal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV of steal records; every column is text named by the header."""
    return files.read_csv(spark, path)


def csv_view_to_json(spark: SparkSession, csv_path: str, out_path: str, view: str = "user") -> DataFrame:
    """Register a header CSV as a SQL view, select everything with SQL, write JSON lines.

    Returns the written JSON read back with every column as text.
    """
    table = files.read_csv(spark, csv_path)
    table.createOrReplaceTempView(view)
    result = spark.sql(f"select * from {view}")
    files.write_json(result, out_path)
    return files.read_json(spark, out_path, schema=table.schema).select(*table.columns)


def import_steals_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    out_path: str,
    user: str | None = None,
    password: str | None = None,
    prefix_digits: int = 1,
) -> DataFrame:
    """Read the steal table over JDBC in parallel ``f_id`` ranges and store it as Parquet.

    ``f_id`` is 32 hex digits, so ranges split on its leading ``prefix_digits``
    hex digits: ``16 ** prefix_digits`` ranges, the first and last open-ended so
    that any id falls in exactly one, plus one task for null ids.  Raise
    ``prefix_digits`` for large tables: 2 gives 257 parallel reads.
    """
    preds = range_predicates("f_id", hex_prefix_boundaries(prefix_digits))
    df = read_jdbc(spark, url, table, user=user, password=password, predicates=preds)
    files.write_parquet(df.select(*STEAL_COLUMNS), out_path)
    return spark.read.schema(BEAN_STEAL).parquet(out_path)
