"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put in a random but
fixed order, a running sum of their words goes along that order, and the cut
falls where the sum meets the budget. A budget beyond the source's own size
takes all of it once or more, and then the same cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.columns import quoted

WORD = r"[^\x20\x09-\x0D]+"


def budgets(
    sizes: dict[str | None, int], weights: dict[str | None, float], most_repeats: float
) -> dict[str | None, float]:
    """Share the total size by weight, with no source above ``most_repeats`` times its own.

    What a full source cannot take goes to the others by weight.
    """
    left, open_sources = float(sum(sizes.values())), set(sizes)
    result = {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {
            s for s in open_sources if left * weights[s] / total >= most_repeats * sizes[s]
        }
        if not full:
            return result | {s: left * weights[s] / total for s in open_sources}
        for source in full:
            result[source] = float(most_repeats * sizes[source])
        left = max(0.0, left - sum(result[s] for s in full))
        open_sources -= full
    return result


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cycle: tuple[float, ...] = (1, 2, 3),
    most_repeats: float = 3,
    rows_per_range: int = 50_000,
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources, by code point with null last, weigh as ``cycle`` says, over and
    over. Returns ``doc_id``, ``source``, ``size`` (words of the text, 0 for
    null), ``source_size``, ``target`` (the source's budget) and ``taken``. The
    document at the cut is taken in part, all others of a source equally often
    or once more. The same rows give the same mix in any order. Only one row for
    each source reaches the driver.
    """
    rows = documents.select(
        quoted(id_column).alias("doc_id"),
        quoted(source_column).alias("source"),
        F.coalesce(F.regexp_count(quoted(text_column), F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    found = sorted(totals.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    weights = {r["source"]: cycle[i % len(cycle)] for i, r in enumerate(found)}
    sizes = {r["source"]: r["size"] for r in found}
    targets = budgets(sizes, weights, most_repeats)
    # Hashes are uniform, so equal slices of their range hold equally many rows of a source.
    plan = documents.sparkSession.createDataFrame(
        [
            (s, sizes[s], targets[s], round(targets[s]), 1 + r["n"] // rows_per_range)
            for r in found
            for s in [r["source"]]
        ],
        "for_source string, source_size long, target double, budget long, ranges long",
    )
    key = F.xxhash64("doc_id")
    placed = (
        rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("for_source")))
        .withColumn("key", key)
        .withColumn("range", F.floor((F.shiftrightunsigned("key", 32) * F.col("ranges")) / 2**32))
    )
    in_source = Window.partitionBy("for_source").orderBy("range")
    before = (
        placed.groupBy("for_source", "range")
        .agg(F.sum("size").alias("range_size"))
        .select(
            F.col("for_source").alias("of_source"),
            F.col("range").alias("of_range"),
            (F.sum("range_size").over(in_source) - F.col("range_size")).alias("before_range"),
        )
    )
    in_range = Window.partitionBy("for_source", "range").orderBy("key", "doc_id", "size")
    running = F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    epochs = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)
    rest = F.col("budget") - epochs * F.col("source_size")
    start = F.col("before_range") + F.col("running") - F.col("size")
    last_part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (
        placed.withColumn("running", running)
        .join(
            before,
            F.col("for_source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")),
        )
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + last_part).cast("long").alias("taken"),
        )
    )
