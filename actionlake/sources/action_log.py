"""Delimited user-action log lines → typed action records.

A log line holds the 13 fields of :data:`actionlake.schemas.ACTION_FIELDS`
joined by a delimiter, with a null token for missing values.  Two dialects exist
in the wild: tab with ``\\N`` (Hive exports) and ``_`` with ``null``.  Both are
handled by the same parser, which is a single narrow projection: split, check,
cast.  A line that cannot be parsed is flagged rather than failing the job, so a
few broken lines in a 100 TB log never stop the run; the caller decides whether
to store the rejects, count them or raise.

Rules:

* split on the delimiter keeping every empty inner field; fields past the 13th
  are ignored;
* a line is bad if it has fewer than 13 fields or if one of
  :data:`~actionlake.schemas.ACTION_NUMERIC_FIELDS` is not an optional minus and
  ASCII digits in bigint range (spaces and carriage returns make it bad);
* a field equal to the null token is null;
* ``-1`` in the click id fields means "no click" and becomes null;
* each id list becomes an ``array<string>`` split on ``,`` without trimming,
  trailing empty ids dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlake.functions.numbers import is_strict_long
from actionlake.functions.text import java_split, split_keep_all
from actionlake.schemas import ACTION_FIELDS, ACTION_LIST_FIELDS, ACTION_NUMERIC_FIELDS

TAB_DIALECT = ("\t", "\\N")
UNDERSCORE_DIALECT = ("_", "null")

_OK = "_line_ok"
_FIELDS = "_fields"

# Digits of a number in the shape check; range is checked separately.
SIGNED_NUMBER = "-?[0-9]+"


def _field(i: int) -> Column:
    return F.get(F.col(_FIELDS), i)


def _nullable(col: Column, null_token: str) -> Column:
    return F.when(col != null_token, col)


def _shape_regex(delimiter: str) -> str:
    """One anchored pattern for a good line: 13 fields, numbers where numbers belong."""
    d = f"\\x{{{ord(delimiter):x}}}"
    parts = [SIGNED_NUMBER if name in ACTION_NUMERIC_FIELDS else f"[^{d}]*" for name in ACTION_FIELDS]
    return "^" + d.join(parts) + f"(?:{d}[\\s\\S]*)?\\z"


def _exact_check(line: Column, delimiter: str) -> Column:
    fields = split_keep_all(line, delimiter)
    ok = F.size(fields) >= len(ACTION_FIELDS)
    for name in ACTION_NUMERIC_FIELDS:
        ok = ok & is_strict_long(F.get(fields, ACTION_FIELDS.index(name)))
    return F.coalesce(ok, F.lit(False))


def _line_ok(line: Column, delimiter: str) -> Column:
    """Whether a line parses, evaluated with one pattern match for almost every line.

    Numbers of up to 18 digits always fit a bigint, so only a line holding a run of
    19 or more digits is split and range-checked field by field.
    """
    if len(delimiter) != 1:
        return _exact_check(line, delimiter)
    return (
        F.when(line.isNull() | ~line.rlike(_shape_regex(delimiter)), F.lit(False))
        .when(~line.rlike("[0-9]{19}"), F.lit(True))
        .otherwise(_exact_check(line, delimiter))
    )


def _flag_lines(lines: DataFrame, line_col: str, delimiter: str) -> DataFrame:
    # The generator keeps the optimizer from copying the split into every use of a field.
    return lines.withColumn(_OK, _line_ok(F.col(line_col), delimiter)).withColumn(
        _FIELDS, F.explode(F.array(split_keep_all(F.col(line_col), delimiter)))
    )


def _typed_fields(null_token: str) -> list[Column]:
    out: list[Column] = []
    for i, name in enumerate(ACTION_FIELDS):
        raw = _field(i)
        # Values were checked by the line flag; try_cast keeps the projection
        # safe even where the optimizer evaluates it next to that check.
        if name in ("click_category_id", "click_product_id"):
            value = raw.try_cast("bigint")
            col = F.when(value != -1, value)
        elif name in ACTION_NUMERIC_FIELDS:
            col = raw.try_cast("bigint")
        elif name in ACTION_LIST_FIELDS:
            col = java_split(_nullable(raw, null_token), ",")
        else:
            col = _nullable(raw, null_token)
        out.append(col.alias(name))
    return out


def parse_action_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("path", "line_no"),
    dialect: tuple[str, str] = TAB_DIALECT,
    on_bad: str = "skip",
) -> DataFrame:
    """Typed action records of the good lines, with the ``keep`` columns in front.

    ``dialect`` is ``(delimiter, null_token)``.  ``on_bad="skip"`` leaves bad lines
    out (see :func:`reject_action_lines` to keep them); ``on_bad="raise"`` fails
    the job on the first bad line, naming it.
    """
    delimiter, null_token = dialect
    flagged = _flag_lines(lines, line_col, delimiter)
    if on_bad == "raise":
        # The check rides on a returned column, so column pruning cannot drop it.
        first, *rest = _typed_fields(null_token)
        error = F.raise_error(F.concat(F.lit("bad action line: "), F.col(line_col)))
        checked = F.when(~F.col(_OK), error).otherwise(first).alias(ACTION_FIELDS[0])
        return flagged.select(*keep, checked, *rest)
    if on_bad != "skip":
        raise ValueError("on_bad must be 'skip' or 'raise'")
    return flagged.where(F.col(_OK)).select(*keep, *_typed_fields(null_token))


def reject_action_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("path", "line_no"),
    dialect: tuple[str, str] = TAB_DIALECT,
) -> DataFrame:
    """The lines that cannot be parsed, unchanged, with the ``keep`` columns in front."""
    delimiter, _ = dialect
    flagged = _flag_lines(lines, line_col, delimiter)
    return flagged.where(~F.col(_OK)).select(*keep, line_col)

