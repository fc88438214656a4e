"""Helpers for columns with any name, and for long lists within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(table: DataFrame, *names: str) -> list[Column]:
    """All columns but those named; upper and lower case are the same name."""
    left_out = {name.lower() for name in names}
    return [quoted(c) for c in table.columns if c.lower() not in left_out]


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of a list combined with all items before it, such as a running sum.

    ``combine`` takes what comes earlier and what follows, and must be associative. Each
    pass doubles how far back the items reach, so n items take about n log n steps,
    where a fold that appends to its result would copy the list for each item.
    """

    def reach_further(done: Column, step: Column) -> Column:
        further = F.transform(
            done,
            lambda item, i: F.when(i >= step, combine(F.get(done, i - step), item)).otherwise(item),
        )
        return F.when(step < F.size(done), further).otherwise(done)

    return F.aggregate(F.array(*[F.lit(2**k) for k in range(30)]), items, reach_further)
