"""Near duplicates by word n-grams: a size-aware similarity join.

Texts are sets of hashed word 5-grams. Two sets that are alike must share some of
their rarest 5-grams, so each set is listed under those only, and one that no other
text has lists nothing. Small sets are listed under pairs of 5-grams instead, which
hardly any other text shares; the size up to which that pays is chosen by cost.

Lists with common members make up a candidate group, within which all links must
lie. A group is cut into blocks of bounded size, and a task compares two blocks
with each other by counting common n-grams. It returns only as many links as tie
the sets together, so a large group of copies is never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.components import connected_components
from larder.llm.columns import quoted
from larder.llm.text_arrays import blocks, distinct, release_unused, scramble, windows, words
from larder.sources.workspace import Workspace

LARGEST_SMALL_SET = 40
# A task counts about this many n-grams at once; more n-grams make more slices.
SLICE_NGRAMS = 1 << 20
# Texts whose n-grams are packed together; a task needs over ten times as much memory.
SENT_BYTES = 1 << 21
BLOCK_SETS = 256
_COLUMNS_AT_ONCE = 4096
_ONE = np.uint64(1)
_HASH_BITS, _TAG_BITS = 63, 32
# A slice is counted in so many parts (a power of two), which bounds a task's memory.
_PART_BITS = 3


def ngram_sets(content: np.ndarray, rows: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes below 2**63.

    A text of fewer words has one, the whole sequence; a text without words none.
    """
    hashes, _, bounds = words(content, rows, fold_case=True)
    grams = windows(hashes, width)
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        count = last - first
        if count >= width or not count:
            own = grams[first : last - width + 1] if count else hashes[:0]
        else:
            own = windows(hashes[first:last], count) + np.uint64(count)
        sets.append(distinct(own >> _ONE))
    return sets


def set_key(grams: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        quoted(id_column).cast("long").alias("doc_id"), quoted(text_column).alias("text")
    )


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """Size and key of each text's set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        for batch in batches:
            sizes, keys = [], []
            for _, content, rows in blocks(batch.column("text")):
                for grams in ngram_sets(content, rows, width):
                    sizes.append(len(grams))
                    keys.append(set_key(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                names=["doc_id", "size", "node"],
            )

    return texts.mapInArrow(summarise, "doc_id long, size long, node long")


def shared_only(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted values whose upper 32 bits others have too, and how many have them."""
    upper = found >> np.uint64(32)
    ends = np.flatnonzero(np.append(upper[1:] != upper[:-1], len(found) > 0)) + 1
    having = np.diff(np.append(0, ends))
    having = np.repeat(having, having)
    return found[having > 1], having[having > 1]


def count_slice(table: pa.Table) -> pa.Table:
    """``node``, ``tag`` and ``sets`` of a slice's n-grams that several sets have."""

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    release_unused()
    tags = column("tags", np.uint32)
    nodes, place = np.unique(column("nodes", np.int64), return_inverse=True)
    place = np.repeat(place.astype(np.uint32), column("uses", np.uint32))
    number = table.column("slice")[0].as_py() << _TAG_BITS
    parts = []
    for part in range(1 << _PART_BITS):
        own = np.flatnonzero(tags >> np.uint32(_TAG_BITS - _PART_BITS) == part)
        # Equal texts are one set, so each n-gram counts once for it.
        found = distinct((tags[own].astype(np.uint64) << np.uint64(32)) | place[own])
        found, having = shared_only(found)
        parts.append(
            pa.RecordBatch.from_arrays(
                [
                    pa.array(nodes[(found & np.uint64(0xFFFFFFFF)).astype(np.int64)]),
                    pa.array((found >> np.uint64(32)).astype(np.int64) + number),
                    pa.array(having),
                ],
                names=["node", "tag", "sets"],
            )
        )
    return pa.Table.from_batches(parts)


def _shared_ngrams(texts: DataFrame, width: int, total: int) -> DataFrame:
    """``node``, ``tag`` and ``sets`` for each n-gram of a set that other sets have too.

    The range of hashes is cut into slices, each counted by one task at a time. A task
    that reads texts sends their n-grams packed, a row for each slice. ``tag`` is the
    slice and the next 32 bits of the hash, enough to tell hashes apart as data grow.
    """
    bits = max(0, (total // SLICE_NGRAMS).bit_length())
    to_slice, to_tag = np.uint64(_HASH_BITS - bits), np.uint64(_HASH_BITS - bits - _TAG_BITS)

    def pack(sets: list[np.ndarray]) -> pa.RecordBatch:
        nodes = np.array([set_key(s) for s in sets], np.int64)
        grams = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
        order = np.argsort(grams >> to_slice, kind="stable")
        grams, owner = grams[order], owner[order]
        tags = (grams >> to_tag).astype(np.uint32)
        cuts = np.searchsorted(grams >> to_slice, np.arange((1 << bits) + 1, dtype=np.uint64))
        columns: tuple[list, ...] = ([], [], [], [])
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(int(cuts[number]), int(cuts[number + 1]))
            firsts = np.flatnonzero(np.append(True, np.diff(owner[own]) > 0))
            uses = np.diff(np.append(firsts, own.stop - own.start)).astype(np.uint32)
            row = number, tags[own].tobytes(), nodes[owner[own][firsts]].tobytes(), uses.tobytes()
            for column, value in zip(columns, row):
                column.append(value)
        kinds = pa.int64(), pa.binary(), pa.binary(), pa.binary()
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            names=["slice", "tags", "nodes", "uses"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        sets, waiting = [], 0
        for batch in batches:
            for _, content, rows in blocks(batch.column("text")):
                sets += ngram_sets(content, rows, width)
                waiting += len(content)
                if waiting >= SENT_BYTES:
                    yield pack(sets)
                    sets, waiting = [], 0
        if sets:
            yield pack(sets)

    packed = texts.mapInArrow(send, "slice long, tags binary, nodes binary, uses binary")
    return packed.groupBy("slice").applyInArrow(count_slice, "node long, tag long, sets long")


def _needed(size: int, percent: int) -> int:
    """How many n-grams any set alike to one of this size shares with it."""
    return -(-size * percent // 100)


def small_set_limit(sizes: dict[int, int], met: float, percent: int) -> int:
    """The size up to which sets are listed under pairs of n-grams.

    Pairs cost a row each. Single n-grams cost a row each and, for each row, the
    ``met`` other sets that it meets on average.
    """

    def cost(limit: int) -> float:
        total = 0.0
        for size, count in sizes.items():
            spare = size - _needed(size, percent)
            if size <= limit:
                total += count * (spare + 2) * (spare + 1) / 2
            if size * 100 > limit * percent:
                total += count * (spare + 1) * (1 + met)
        return total

    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def _lists(sets: DataFrame, percent: int, limit: int) -> DataFrame:
    """``key`` and ``node``: the lists in which each set has to look for alike ones.

    ``sets`` have their ``size`` and, rarest first, the ``tags`` that other sets have.
    The n-grams that no other set has are rarer still and come before those.
    """

    def keys_of(tags: np.ndarray, size: int) -> np.ndarray:
        spare, alone = size - _needed(size, percent), size - len(tags)
        keys = [tags[:0]]
        if size * 100 > limit * percent:
            keys.append(scramble(tags[: max(0, spare + 1 - alone)]))
        if size <= limit:
            rare = tags[: max(0, spare + 2 - alone)]
            first, second = np.triu_indices(len(rare), 1)
            keys.append(scramble(scramble(rare[first]) * np.uint64(3) + rare[second]))
        return np.concatenate(keys).view(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            keys = [keys_of(t, s) for t, s in zip(_arrays(batch.column("tags")), batch.column("size").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, nodes[:0]])), pa.array(np.repeat(nodes, [len(k) for k in keys]))],
                names=["key", "node"],
            )

    return sets.mapInArrow(send, "key long, node long")


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """The rows of an Arrow list column."""
    values = column.values.to_numpy().view(np.uint64)
    ends = column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def links_between(
    sets: list[np.ndarray], sizes: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Pairs of places of alike sets, enough to tie together all that links connect.

    Of each set, those members are given that other sets may have; ``sizes`` count all.
    """
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Only n-grams that two sets have count; they are numbered and taken in runs.
    number = np.cumsum(uses > 1) - 1
    shared = uses[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int((uses > 1).sum()), _COLUMNS_AT_ONCE):
        start, end = np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        has[row[start:end], column[start:end] - first] = 1
        common += (has @ has.T).astype(np.int64)
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, open_sets = [], np.ones(len(sets), bool)
    while open_sets.any():
        waiting = [int(np.argmax(open_sets))]
        open_sets[waiting[0]] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(alike[at] & open_sets).tolist()
            open_sets[reached] = False
            links += [(at, other) for other in reached]
            waiting += reached
    return links


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each candidate group, found block by block."""

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = [s for chunk in table.column("tags").chunks for s in _arrays(chunk)]
        sizes = table.column("size").to_numpy()
        pairs = [(nodes[a], nodes[b]) for a, b in links_between(sets, sizes, percent)]
        left, right = zip(*pairs) if pairs else ((), ())
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})

    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    counts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(counts, "root")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .select("root", "node", "block", "blocks", other.alias("other"))
        # Within a large group, a block also meets itself when it meets any other.
        .where("blocks = 1 OR block <> other")
        .select("root", "node", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    )
    return (
        placed.join(sets, "node")
        .groupBy("root", "a", "b")
        .applyInArrow(compare, "left long, right long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of ``percent`` or more; a component is what links lead to, named
    by its least id. Words are what ASCII white space separates, without regard
    to the case of A-Z. A text of fewer than ``width`` words is one n-gram. A text
    that is null or has no words has none and is linked with nothing. Every row
    stays, repeated ones too. Sets are told apart by a 64-bit hash.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    texts = _texts(documents, id_column, text_column)
    summaries = space.keep(_summaries(texts, width))
    total = summaries.agg(F.sum("size")).first()[0] or 0
    shared = space.keep(_shared_ngrams(texts, width, total))

    met = shared.agg(F.sum(F.col("sets") - 1)).first()[0] or 0
    small = summaries.where(F.col("size").between(1, 2 * LARGEST_SMALL_SET))
    sizes = {r["size"]: r["count"] for r in small.groupBy("size").count().collect()}
    limit = small_set_limit(sizes, met / max(1, total), percent)

    # A set with enough n-grams of its own is like no other.
    needed = F.ceil(F.col("size") * percent / F.lit(100) - 1e-9)
    counted = shared.groupBy("node").agg(F.count("*").alias("known"))
    wanted = summaries.where("size > 1").select("node", "size").distinct().join(counted, "node")
    wanted = wanted.where(F.col("known") >= needed).select("node", "size")
    rarest_first = F.array_sort(F.collect_list(F.struct("sets", "tag")))["tag"]
    sets = shared.join(wanted, "node").groupBy("node", "size").agg(rarest_first.alias("tags"))
    sets = space.keep(sets)

    lists = space.keep(_lists(sets, percent, limit))
    least = lists.groupBy("key").agg(F.min("node").alias("root"))
    met = lists.join(least, "key").where("node <> root").select("node", "root")
    candidates = connected_components(met.distinct(), space)
    groups = connected_components(_links(candidates, sets, percent), space)

    with_words = summaries.where("size > 0").join(groups, "node", "left")
    with_words = with_words.withColumn("root", F.coalesce("root", "node"))
    named = with_words.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    result = with_words.join(named, "root").select("doc_id", "size", "component_id")
    alone = summaries.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return space.finish(result.unionByName(alone).withColumnRenamed("size", "n_shingles"))
