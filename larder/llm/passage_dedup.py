"""Removal of passages that several documents share.

Texts get borders that depend on nearby words alone, so a passage has the same
ones wherever it stands. Each stretch between borders that is just long enough
to be a passage is hashed without regard to case and white space, and equal
hashes are counted over the whole corpus. The earliest occurrence stays; later
ones are removed, overlapping ones together. What is removed thus stood
together before, and short repeated lines, such as a licence notice, are left
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.columns import quoted
from larder.llm.text_arrays import blocks, hash_spans, windows, words

SHORT_WORDS = 4
BORDER_WORDS = 10
_STOP = np.isin(np.arange(256), list(b".!?"))
_GAP = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def borders(hashes: np.ndarray, opens: np.ndarray, text_opens: np.ndarray) -> np.ndarray:
    """The words that start a unit.

    These are the first words of texts and sentences, except sentences right
    after a short one, and in any BORDER_WORDS words without such a start the one
    whose hash with the word before is least.
    """
    recent = np.zeros(len(opens), bool)
    for back in range(1, SHORT_WORDS):
        recent[back:] |= opens[:-back]
    fixed = text_opens | (opens & ~recent)
    value = hashes.copy()
    value[1:] = windows(hashes, 2)
    value |= np.uint64(1)
    value[fixed] = 0
    count = len(value) - BORDER_WORDS + 1
    if count <= 0:
        return np.flatnonzero(fixed)
    least = value[:count].copy()
    for shift in range(1, BORDER_WORDS):
        np.minimum(least, value[shift : shift + count], out=least)
    highest = np.zeros(len(value), np.uint64)
    for shift in range(BORDER_WORDS):
        part = highest[shift : shift + count]
        np.maximum(part, least, out=part)
    chosen = highest == value
    # Of one word said over and over, only the first counts.
    chosen[1:] &= value[1:] != value[:-1]
    return np.flatnonzero(fixed | chosen)


def stretches(content: np.ndarray, rows: np.ndarray, least_words: int) -> dict[str, np.ndarray]:
    """Hash, row, first word, words and span in code points of each stretch.

    A stretch runs from a border to the first one ``least_words`` words on, or
    ends at a border and starts at the last one as far before it.
    """
    hashes, starts, bounds = words(content, rows, fold_case=True)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("hash", "row", "first", "words", "start", "end")}
    points = np.cumsum(~_CONTINUES[content]) - 1
    last_solid = np.maximum.accumulate(np.where(~_GAP[content], np.arange(len(content)), 0))
    ends = last_solid[np.append(starts[1:], len(content)) - 1]
    feeds = np.concatenate([[0], np.cumsum(content == 10)])
    text_opens = np.zeros(len(starts), bool)
    text_opens[bounds[:-1][np.diff(bounds) > 0]] = True
    opens = text_opens.copy()
    opens[1:] |= _STOP[content[ends[:-1]]] | (feeds[starts[1:]] > feeds[starts[:-1]])

    cuts = np.append(borders(hashes, opens, text_opens), len(starts))
    onward = np.searchsorted(cuts, cuts + least_words)
    back = np.searchsorted(cuts, cuts - least_words, "right") - 1
    at = np.arange(len(cuts))
    pairs = np.concatenate(
        [
            (at * len(cuts) + onward)[onward < len(cuts)],
            (back * len(cuts) + at)[back >= 0],
        ]
    )
    first, last = (cuts[k] for k in np.divmod(np.unique(pairs), len(cuts)))
    row = np.searchsorted(bounds, first, "right") - 1
    inside = last <= bounds[row + 1]
    first, last, row = first[inside], last[inside], row[inside]
    from_point = points[np.minimum(rows[:-1], len(content) - 1)][row]
    return {
        "hash": hash_spans(hashes, first, last).view(np.int64),
        "row": row,
        "first": first - bounds[row],
        "words": last - first,
        "start": points[starts[first]] - from_point,
        "end": points[ends[last - 1]] + 1 - from_point,
    }


def repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_words: int = 25,
) -> DataFrame:
    """The passages to remove, with their places in the original texts.

    One row for each passage: ``doc_id``, ``start`` and ``end`` in code points
    (end exclusive), ``n_words``, and ``kept_doc_id``, a document that keeps an
    earlier occurrence. Documents rank by id, then by place in the text. A
    passage is made of overlapping or touching stretches of ``least_words`` words
    or more, each of which stood together earlier. What some other text repeats from
    here for the first time stays, so every removed stretch still stands somewhere. Up to BORDER_WORDS words at
    either end of a repeated passage may stay. Rows without an id or text have no
    passages; rows that repeat an id count as one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content, rows in blocks(batch.column("text")):
                found = stretches(content, rows, least_words)
                ids = batch.column("doc_id").slice(first, len(rows) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found["hash"], pa.int64()),
                        ids.take(pa.array(found["row"], pa.int64())),
                        *[pa.array(found[k], pa.int32()) for k in ("first", "words", "start", "end")],
                    ],
                    names=["hash", "doc_id", "first", "words", "start", "end"],
                )

    units = (
        documents.select(
            quoted(id_column).cast("long").alias("doc_id"), quoted(text_column).alias("text")
        )
        .dropna()
        .mapInArrow(
            cut, "hash long, doc_id long, first int, words int, start int, `end` int"
        )
    )
    place = F.struct("doc_id", "first")
    # A stretch of half the corpus reaches the shuffle as one row for each task.
    shared = (
        units.groupBy("hash", "words")
        .agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .where("kept < latest")
        .drop("latest")
    )
    # Within one text, an earlier occurrence must be over before the later one starts.
    kept_id, kept_end = F.col("kept.doc_id"), F.col("kept.first") + F.col("words")
    earlier = (kept_id < F.col("doc_id")) | ((kept_id == F.col("doc_id")) & (kept_end <= F.col("first")))
    is_kept = (kept_id == F.col("doc_id")) & (F.col("kept.first") == F.col("first"))

    # Dealt out by document once, before each stretch becomes two rows.
    found = (
        units.join(shared, ["hash", "words"])
        .where(earlier | is_kept)
        .select("doc_id", "first", "words", "start", "end", F.when(~is_kept, kept_id).alias("kept_id"))
        .repartition("doc_id")
    )
    stays = F.col("kept_id").isNull()

    def edge(at: str, word, step: int):
        """A border of a stretch: how many stretches to remove and to keep start or end there."""
        return F.struct(
            F.col(at).alias("at"),
            word.alias("word"),
            F.when(stays, 0).otherwise(step).alias("cut"),
            F.when(stays, step).otherwise(0).alias("keep"),
            "kept_id",
        )

    edges = (
        found.select(
            "doc_id",
            F.explode(
                F.array(edge("start", F.col("first"), 1), edge("end", F.col("first") + F.col("words"), -1))
            ).alias("edge"),
        )
        .groupBy("doc_id", "edge.at")
        .agg(
            F.min("edge.word").alias("word"),
            F.sum("edge.cut").alias("cut"),
            F.sum("edge.keep").alias("keep"),
            F.min("edge.kept_id").alias("kept_id"),
        )
    )
    order = Window.partitionBy("doc_id").orderBy("at")
    # What another text points to as its earlier occurrence stays, whatever else covers it.
    removed = (F.sum("cut").over(order) > 0) & (F.sum("keep").over(order) == 0)
    return (
        edges.select("*", removed.alias("removed"), F.lead("at").over(order).alias("end"), F.lead("word").over(order).alias("last"))
        .withColumn("run", F.sum(F.when(F.col("removed"), 0).otherwise(1)).over(order))
        .withColumn("kept_id", F.last("kept_id", ignorenulls=True).over(order))
        .where("removed")
        .groupBy("doc_id", "run")
        .agg(
            F.min("at").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("word")).cast("long").alias("n_words"),
            F.min("kept_id").alias("kept_doc_id"),
        )
        .where("n_words > 0")
        .drop("run")
    )


def remove_passages(
    documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with the passages cut out of their texts; all rows stay."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def kept(text, cuts):
            if text is None or cuts is None:
                return text
            parts, at = [], 0
            for span in sorted(cuts, key=lambda s: s["start"]):
                parts.append(text[at : span["start"]])
                at = span["end"]
            return "".join([*parts, text[at:]])

        return pd.Series([kept(t, c) for t, c in zip(texts, spans)], dtype=object)

    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("cut_spans")
    )
    # The document is carried whole, so its columns may have any names.
    whole = documents.select(F.struct("*").alias("whole"), quoted(id_column).cast("long").alias("cut_id"))
    joined = whole.join(cuts, "cut_id", "left")
    text = without(F.col("whole")[text_column], F.col("cut_spans"))
    return joined.select(F.col("whole").withField(f"`{text_column}`", text).alias("whole")).select("whole.*")
