"""Strict decoding of text that should be one JSON object."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """``df`` with the object in column ``text`` as struct ``name``; null unless the text is exactly one object.

    The text is read as the first of two elements of an array.  The second holds a key that no
    input can know, so it is found in its place only if nothing stands before or after the
    object.  The generator keeps the optimizer from copying the parse into every expression
    that uses a field.
    """
    end = f"_end_{uuid4().hex}"
    closed = T.ArrayType(T.StructType([*schema.fields, T.StructField(end, T.BooleanType())]))
    found = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(f',{{"{end}":true}}]')), closed, _STRICT)
    whole = (F.size(name) == 2) & F.get(name, F.lit(1))[end]
    return df.withColumn(name, F.explode(F.array(found))).withColumn(name, F.when(whole, F.get(name, F.lit(0)).dropFields(end)))
