"""Column expressions for splitting text the way Java's ``String.split`` does.

Log files and word-count corpora in this domain were historically produced and
consumed by JVM programs calling ``line.split(sep)``.  That call keeps leading and
inner empty tokens, drops trailing empty tokens, turns ``""`` into ``[""]`` and a
string made only of separators into ``[]``.  Spark's ``split`` keeps trailing
empty tokens, so the rule is rebuilt here from built-in expressions; everything
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def split_pattern(sep: str) -> str:
    """A Java regular expression that matches the literal ``sep``.

    A single ordinary character (or a backslash and a non-alphanumeric one) is
    kept in the form that ``String.split`` handles without compiling a regular
    expression, which is the difference between a fast and a slow split.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "".join(f"\\x{{{ord(ch):x}}}" for ch in sep)


def strip_trailing(col: Column, sep: str) -> Column:
    """``col`` without any run of ``sep`` at its very end."""
    if len(sep) == 1:
        return F.rtrim(col, F.lit(sep))
    return F.regexp_replace(col, f"(?:{split_pattern(sep)})+\\z", "")


def java_split(col: Column, sep: str) -> Column:
    """Split ``col`` on the literal ``sep`` with Java ``String.split`` semantics.

    ``""`` gives ``[""]``, a value made only of separators gives ``[]``, trailing
    empty tokens are dropped and every other empty token is kept.  A null input
    gives null.
    """
    stripped = strip_trailing(col, sep)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, split_pattern(sep), -1))
    )


def split_keep_all(col: Column, sep: str) -> Column:
    """Split ``col`` on the literal ``sep``, keeping every empty token."""
    return F.split(col, split_pattern(sep), -1)


def line_tokens(line: Column) -> Column:
    """Space-separated tokens of one line: case, punctuation and Unicode form kept.

    An empty line is one empty token, a line of spaces has none, doubled and
    leading spaces give empty tokens and a tab is part of a token.
    """
    return java_split(line, " ")


def text_lines(text: Column) -> Column:
    """The newline-separated lines of a text; a final newline leaves an empty last line."""
    return split_keep_all(text, "\n")
