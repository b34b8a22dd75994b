"""Plain-Python models that the Spark operators are checked against."""

from __future__ import annotations


def java_split(s: str | None, sep: str) -> list[str] | None:
    """Java ``String.split`` on a literal separator."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def classify(click: int | None, orders: str | None, pays: str | None) -> list[tuple[str, str]]:
    """(action, category) pairs of one typed action row."""
    if click is not None and click != -1:
        return [("click", str(click))]
    if orders is not None:
        return [("order", c) for c in java_split(orders, ",")]
    if pays is not None:
        return [("pay", c) for c in java_split(pays, ",")]
    return []
