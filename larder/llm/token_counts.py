"""Token counts without tokenizing the corpus.

A pre-token always has the same number of tokens. Each distinct one is counted
once, and a document's count is the sum over its own pre-tokens. The most
frequent ones, a small table of fixed size, are added up while a document is
read; the others meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import quoted
from larder.llm.pretokens import default_path, kept_pretokens
from larder.sources.scratch import shared_dir


def count_units(documents: DataFrame, text_column: str, path: str) -> DataFrame:
    """Every distinct pre-token with its occurrences and its number of tokens."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokens = kept_pretokens(path)
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(pretokens.split(text.as_py()))
            columns = [pa.array(found, pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["unit", "uses"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokens = kept_pretokens(path)
        for batch in batches:
            counts = [len(pretokens.encode(unit)) for unit in batch.column("unit").to_pylist()]
            yield batch.append_column("tokens", pa.array(counts, pa.int32()))

    texts = documents.select(quoted(text_column).alias("text")).where("text <> ''")
    units = texts.mapInArrow(occurrences, "unit string, uses long")
    counted = units.groupBy("unit").agg(F.sum("uses").alias("uses"))
    return counted.mapInArrow(tokens, "unit string, uses long, tokens int")


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_frequent: int = 200_000,
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each document.

    Counts are those of the tokenizer in ``tokenizer_path`` without added tokens;
    a special string inside a text is one token. Null and empty texts have 0.
    Every row stays, repeated ones too. At most ``most_frequent`` pre-tokens are
    sent to all tasks; the result does not depend on it.
    """
    path = tokenizer_path or default_path()
    shared_dir(documents.sparkSession)
    units = count_units(documents, text_column, path).checkpoint()

    # The lowest power of two that few enough pre-tokens reach in uses.
    level = F.floor(F.log2("uses"))
    left, least = most_frequent, 64
    for row in units.groupBy(level.alias("level")).count().sort(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    frequent = {
        row["unit"]: row["tokens"]
        for row in units.where(level >= least).select("unit", "tokens").collect()
    }
    sent = documents.sparkSession.sparkContext.broadcast(frequent)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokens, known = kept_pretokens(path), sent.value
        for batch in batches:
            rows, units, uses, bounds = [], [], [], [0]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                content = text.encode()
                key = xxhash.xxh3_64_intdigest(content) - 2**63
                # The document's own entry has a name that no pre-token can have.
                units.append(f"\0{key} {doc_id}")
                uses.append(1)
                total = 0
                for unit, times in Counter(pretokens.split(text)).items():
                    if unit in known:
                        total += times * known[unit]
                    else:
                        units.append(unit)
                        uses.append(times)
                rows.append((key, len(content), total))
                bounds.append(len(units))
            numbers = zip(*rows) if rows else [[], [], []]
            lists = [pa.array(units, pa.string()), pa.array(uses, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *[pa.array(column, pa.int64()) for column in numbers],
                    *[pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), x) for x in lists],
                ],
                names=["doc_id", "key", "n_bytes", "total", "unit", "uses"],
            )

    texts = documents.select(
        quoted(id_column).cast("long").alias("doc_id"),
        F.coalesce(quoted(text_column), F.lit("")).alias("text"),
    )
    own = texts.mapInArrow(
        add_up,
        "doc_id long, key long, n_bytes long, total long, unit array<string>, uses array<int>",
    )
    entry = own.select(
        "doc_id", "key", "n_bytes", "total", F.posexplode(F.arrays_zip("unit", "uses"))
    )
    uses = entry.select(
        "doc_id",
        "key",
        "n_bytes",
        F.when(F.col("pos") == 0, F.col("total")).alias("total"),
        F.col("col.unit").alias("unit"),
        F.col("col.uses").alias("uses"),
    )
    rare = units.where(level < least).select("unit", "tokens")
    summed = (
        uses.join(rare, "unit", "left")
        .groupBy("doc_id", "key", "n_bytes")
        .agg(
            F.sum(F.coalesce("total", F.col("uses") * F.col("tokens"))).alias("tokens"),
            F.count("total").cast("int").alias("copies"),
        )
    )
    # Rows that repeat an id and text were added up together.
    return summed.select(
        "doc_id",
        "n_bytes",
        F.expr("tokens div copies").alias("n_tokens"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")
