"""Packing documents into sequences of bounded length, in their order.

The documents of a partition form one stream of tokens. Dynamic programming
chooses where to cut it: at the end of a document for free, after a sentence
for a small penalty, elsewhere for a larger one, so that penalties and padding
together are least. A monotone queue finds each cut's best predecessor.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from larder.llm.columns import quoted
from larder.llm.pretokens import default_path, kept_pretokens

END_ID = 1
SENTENCE_PENALTY, WORD_PENALTY, SEQUENCE_COST = 4, 16, 24
STRIDE = 256
BLOCK_TOKENS = 1 << 20
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def _places_apart(places: np.ndarray, lengths: list[int]) -> dict[int, list[int]]:
    """For each place, which earlier ones lie exactly one of ``lengths`` before it."""
    number = np.full(int(places[-1]) + 1, -1)
    number[places] = np.arange(len(places))
    found: dict[int, list[int]] = {}
    for length in lengths:
        later = np.flatnonzero(places >= length)
        earlier = number[places[later] - length]
        for j, i in zip(later[earlier >= 0].tolist(), earlier[earlier >= 0].tolist()):
            found.setdefault(j, []).append(i)
    return found


def choose_cuts(places: list[int], penalties: list[int], most: int) -> list[int]:
    """Where to cut a stream, from its start to its end, both included.

    ``places`` are the possible cuts in order, 0 and the end among them, at most
    ``most`` apart. A sequence is padded to ``most`` unless its length is a power
    of two.
    """
    shorter = [most >> k for k in range(1, 5)] if most & (most - 1) == 0 else []
    unpadded = _places_apart(np.array(places), shorter)
    cost, previous = [0], [0]
    # Padding from i to j is most - places[j] + places[i], so i only counts by cost + place.
    waiting = deque([(0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[waiting[0][1]] < place - most:
            waiting.popleft()
        best, source = waiting[0]
        best += most - place
        for i in unpadded.get(j, ()):
            if cost[i] < best:
                best, source = cost[i], i
        best += penalties[j] + SEQUENCE_COST
        cost.append(best)
        previous.append(source)
        reach = best + place
        while waiting and waiting[-1][0] >= reach:
            waiting.pop()
        waiting.append((reach, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = previous[j]
    return [0, *reversed(cuts)]


def possible_cuts(
    stream: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray
) -> tuple[list[int], list[int]]:
    """Places and penalties: document ends, sentence ends, and steps through longer gaps."""
    # One more than the penalty of a cut before each token; 0 is no cut.
    marks = np.zeros(len(stream) + 1, np.uint8)
    marks[1:][ends_sentence[stream]] = SENTENCE_PENALTY + 1
    marks[[0, -1]] = WORD_PENALTY + 1
    marks[document_ends] = 1
    natural = np.flatnonzero(marks)
    for i in np.flatnonzero(np.diff(natural) > STRIDE).tolist():
        marks[natural[i] + STRIDE : natural[i + 1] : STRIDE] = WORD_PENALTY + 1
    places = np.flatnonzero(marks)
    return places.tolist(), (marks[places].astype(np.int64) - 1).tolist()


@lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each token of a vocabulary, whether a sentence may end with it."""
    tokenizer = kept_pretokens(path).tokenizer
    tokens = [[i] for i in range(tokenizer.get_vocab_size())]
    last = [text[-1:] for text in tokenizer.decode_batch(tokens, skip_special_tokens=False)]
    return np.array([c in (".", "!", "?", "\n") for c in last])


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = 2048,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is its text's ids and the end id 1; null and empty texts are the
    end id alone. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's. ``ids_crc32`` is that of the piece's ids as
    little-endian 32-bit numbers. Every row is packed, repeated ones too, in the
    order of its partition. Only the last sequences of a partition are short.
    """
    path = tokenizer_path or default_path()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokens, ends_sentence = kept_pretokens(path), sentence_ends(path)
        sequence = TaskContext.get().partitionId() << 33
        # Documents not yet cut: id, all ids, and how many of them are packed.
        open_documents: list[tuple[int | None, np.ndarray, int]] = []
        waiting = 0

        def flush(final: bool) -> pa.RecordBatch:
            nonlocal sequence, open_documents, waiting
            parts = [ids[done:] for _, ids, done in open_documents]
            stream = np.concatenate(parts)
            ends = np.cumsum([len(p) for p in parts])
            cuts = choose_cuts(*possible_cuts(stream, ends, ends_sentence), sequence_tokens)
            if not final:
                cuts.pop()  # the last sequence waits for more documents
            edges = np.union1d(cuts, ends[ends < cuts[-1]])
            begins = np.concatenate([[0], ends[:-1]])
            rows = []
            owner = np.searchsorted(ends, edges[:-1], "right").tolist()
            place = (np.searchsorted(cuts, edges[:-1], "right") - 1).tolist()
            for start, end, o, s in zip(edges[:-1].tolist(), edges[1:].tolist(), owner, place):
                doc_id, ids, done = open_documents[o]
                rows.append(
                    (
                        doc_id,
                        done + start - int(begins[o]),
                        end - start,
                        zlib.crc32(stream[start:end].tobytes()),
                        len(ids),
                        sequence + s,
                        start - cuts[s],
                    )
                )
            sequence += len(cuts) - 1
            first = int(np.searchsorted(ends, cuts[-1], "right"))
            left = open_documents[first:]
            if left:
                doc_id, ids, done = left[0]
                left[0] = (doc_id, ids, done + cuts[-1] - int(begins[first]))
            open_documents, waiting = left, int(ends[-1]) - cuts[-1]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=names
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                content = pretokens.ids(text.as_py() or "") + END_ID.to_bytes(4, "little")
                ids = np.frombuffer(content, "<u4")
                open_documents.append((doc_id.as_py(), ids, 0))
                waiting += len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield flush(final=False)
        if open_documents:
            yield flush(final=True)

    return documents.select(
        quoted(id_column).cast("long").alias("doc_id"), quoted(text_column).alias("text")
    ).mapInArrow(pack, SCHEMA)
