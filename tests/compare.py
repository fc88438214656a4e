"""Helpers that compare Spark results with expected rows, as multisets."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Row


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(_norm(r) for r in rows)


def difference(spark_rows, expected_rows) -> str:
    """Empty when equal as multisets; otherwise a short description of the gap."""
    ours, theirs = normalized_rows(spark_rows), normalized_rows(expected_rows)
    if ours == theirs:
        return ""
    extra = list((ours - theirs).elements())[:3]
    missing = list((theirs - ours).elements())[:3]
    return (
        f"{sum(ours.values())} rows vs {sum(theirs.values())} expected; "
        f"unexpected {extra}; missing {missing}"
    )
