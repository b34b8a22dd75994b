"""Spellings of search keywords, brought together under the most used one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from actionlake.session import work_dir

#: Up to this many code points, forms are found by what is left after deletions; longer ones by unchanged thirds.
MOST_DELETED = 30


@F.pandas_udf(StringType())
def keyword_form(keywords: pd.Series) -> pd.Series:
    """A keyword in compatible Unicode characters, lower case, and with single spaces inside only."""
    return keywords.map(lambda k: None if k is None else " ".join(w for w in unicodedata.normalize("NFKC", k).lower().split(" ") if w))


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.char_length(text))
    return F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.char_length(text))))


def _third(text: Column, length: Column, part: int, shift: int) -> Column:
    """Key of what stands in ``text`` where a text of ``length`` has its ``part``-th third, moved by ``shift``."""
    first, end = (F.floor(length * k / 3).cast("int") for k in (part, part + 1))
    return F.xxhash64(F.lit(part), length, F.substring(text, first + shift + 1, end - first))


def _keys(form: Column) -> Column:
    """Keys of which any two alike forms share one.

    Two texts one or two edits apart become equal by at most as many deletions in each.  Of
    the thirds of a text, two edits leave one unchanged, moved by two places at most.
    """
    length = F.char_length(form)
    once = _without_one(form)
    deleted = F.concat(F.array(form), once, F.when(length >= 8, F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>")))
    thirds = [_third(form, length - shorter, part, shift) for shorter in range(3) for part in range(3) for shift in range(-2, 3)]
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.when(length.between(4, MOST_DELETED + 2), F.transform(deleted, lambda t: F.xxhash64(t))).otherwise(none),
        F.when(length > MOST_DELETED, F.array(*thirds)).otherwise(none),
    ))


def _pointers(forms: DataFrame) -> DataFrame:
    """``form`` and ``main_form``: the most used of all forms alike, for forms that have a better one than themselves."""
    keyed = forms.select("form", "searches", F.explode(_keys(F.col("form"))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    better = (F.col("b.searches") > F.col("a.searches")) | ((F.col("b.searches") == F.col("a.searches")) & (F.col("b.form") < F.col("a.form")))
    edits = F.when(F.least(F.char_length("a.form"), F.char_length("b.form")) >= 8, 2).otherwise(1)
    alike = F.levenshtein("a.form", "b.form", 2).between(F.lit(0), edits)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & better & alike)
    best = F.min(F.struct((-F.col("b.searches")).alias("order"), F.col("b.form").alias("form")))
    return pairs.groupBy(F.col("a.form").alias("form")).agg(best["form"].alias("main_form"))


def keyword_spellings(df: DataFrame) -> DataFrame:
    """Every form of a search keyword with its searches, its main form, and that one's searches in all forms.

    Two forms are alike if one edit turns one into the other, or two where both have at
    least eight characters; forms under four characters are like no other.  Each form
    points to the most used of those like it, ties to the first in code-point order, and
    the main form is where the pointers end.  Rows without a keyword are left out.

    Only forms that share a key are compared, and only alike ones leave the join, so the
    work follows the number of forms and of their near neighbours.  Pointers are followed
    in doubling steps, each written to the shared work folder.  Columns: form, searches,
    main_form, group_searches.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "keyword_spellings")
    counted = df.where(F.col("search_keyword").isNotNull()).groupBy("search_keyword").agg(F.count("*").alias("n"))
    counted.groupBy(keyword_form("search_keyword").alias("form")).agg(F.sum("n").alias("searches")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    _pointers(forms).write.parquet(f"{folder}/0")
    step = 0
    while True:
        pointers = spark.read.parquet(f"{folder}/{step}")
        further = pointers.select(F.col("form").alias("main_form"), F.col("main_form").alias("further"))
        followed = pointers.join(further, "main_form", "left")
        if followed.where(F.col("further").isNotNull()).isEmpty():
            break
        step += 1
        followed.select("form", F.coalesce("further", "main_form").alias("main_form")).write.parquet(f"{folder}/{step}")
    named = forms.join(pointers, "form", "left").withColumn("main_form", F.coalesce("main_form", "form"))
    groups = named.groupBy("main_form").agg(F.sum("searches").alias("group_searches"))
    return named.join(groups, "main_form").select("form", "searches", "main_form", "group_searches")
