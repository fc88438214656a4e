"""Periodic stretches of words, such as a phrase said over and over.

A run is a stretch that repeats with a period, at least ``exponent`` times, and
that no neighbouring word continues. Words are appended one by one to a suffix
automaton. Each append walks from the new prefix's state to the root, as the
access operation of a link-cut tree does, and recolours that path with the new
end. A recoloured segment knows where its strings ended before; if that is no
further back than they are long, they form a square, and squares of one period
grow into a run.

Most texts repeat nothing, so the automaton only reads stretches that can hold a
run: those where the same words come again soon enough.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import others, quoted
from larder.llm.text_arrays import blocks, scramble, windows, words

RUNS = "array<struct<start:long, length:long, period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixAutomaton:
    """States of all substrings: ``length`` of the longest, ``link`` to the next shorter kind."""

    def __init__(self, symbols: list[int]):
        self.length, self.link, self.prefixes = [0], [-1], []
        following: list[dict[int, int]] = [{}]
        length, link, last = self.length, self.link, 0
        for symbol in symbols:
            state = len(length)
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            at = last
            while at >= 0 and symbol not in following[at]:
                following[at][symbol] = state
                at = link[at]
            if at >= 0:
                reached = following[at][symbol]
                if length[at] + 1 == length[reached]:
                    link[state] = reached
                else:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[reached])
                    following.append(following[reached].copy())
                    while at >= 0 and following[at].get(symbol) == reached:
                        following[at][symbol] = copy
                        at = link[at]
                    link[reached] = link[state] = copy
            self.prefixes.append(state)
            last = state

    def heavy_paths(self) -> list[int]:
        """For each state, the top of its path when every state continues its parent's largest branch."""
        order = np.argsort(self.length, kind="stable").tolist()
        size, heavy = [1] * len(order), [-1] * len(order)
        for state in reversed(order[1:]):
            above = self.link[state]
            size[above] += size[state]
            if heavy[above] < 0 or size[state] > size[heavy[above]]:
                heavy[above] = state
        top = list(range(len(order)))
        for state in order:
            if heavy[state] >= 0:
                top[heavy[state]] = top[state]
        return top


def runs_of(symbols: list[int], exponent: int) -> dict[tuple[int, int], int]:
    """The end of each run by its start and period."""
    automaton = SuffixAutomaton(symbols)
    length, link, top = automaton.length, automaton.link, automaton.heavy_paths()
    # Each path's colours from its top down, last first: up to which length, and the latest end.
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        below = -1
        while state > 0:
            path, reach = top[state], length[state]
            known = colours.setdefault(path, [])
            segments = []
            while known and known[-1][0] <= reach:
                segments.append(known.pop())
            if known and (not segments or segments[-1][0] < reach):
                segments.append((reach, known[-1][1]))
            known.append((reach, end))
            # A colour that goes on from the path below has its longest strings there.
            for longest, before in reversed(segments):
                if before != below:
                    below, period = before, end - before
                    if longest >= (exponent - 1) * period:
                        found[end + 1 - longest - period, period] = end + 1
            state = link[path]
    return found


def candidate_stretches(
    hashes: np.ndarray, bounds: np.ndarray, least_words: int, exponent: int
) -> list[tuple[int, int, int]]:
    """Row, first word and end of stretches outside of which no run can lie.

    In a run, all but one period comes again a period later, so any ``width`` words
    of that part do. A run thus has neighbouring places whose next copies are no
    further than a period, and with a longer period it has more such places.
    """
    width = max(1, least_words - least_words // exponent)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    grams = windows(hashes, width)
    whole = bounds[1:][row[: len(grams)].astype(np.int64)] - np.arange(len(grams)) >= width
    place = np.flatnonzero(whole)
    keys = grams[place] ^ scramble(row[place] + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    first, after = place[order[:-1][same]], place[order[1:][same]]
    order = np.argsort(first)
    first, after = first[order], after[order]
    while len(first):
        breaks = np.flatnonzero(np.append(True, np.diff(first) > 1))
        sizes = np.diff(np.append(breaks, len(first)))
        # A run of period q has at least (exponent - 1) * q - width + 1 such places.
        longest = np.repeat((sizes + width - 1) // (exponent - 1), sizes)
        near = after - first <= longest
        if near.all():
            break
        first, after = first[near], after[near]
    if not len(first):
        return []
    row_end = bounds[np.searchsorted(bounds, first, "right")]
    ends = np.maximum.accumulate(np.minimum(first + longest + width, row_end))
    opens = np.append(True, first[1:] >= ends[:-1])
    starts, closes = first[opens], ends[np.append(opens[1:], True)]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return [
        (int(r), int(a - bounds[r]), int(b - bounds[r])) for r, a, b in zip(rows, starts, closes)
    ]


def runs_by_row(
    hashes: np.ndarray, bounds: np.ndarray, least_words: int, exponent: int
) -> dict[int, list[tuple[int, int, int]]]:
    """Start, length and period of the runs of each row that has any, in order."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for row, first, last in candidate_stretches(hashes, bounds, least_words, exponent):
        symbols = hashes[bounds[row] + first : bounds[row] + last].tolist()
        for (start, period), end in runs_of(symbols, exponent).items():
            if end - start >= least_words:
                found.setdefault(row, []).append((first + start, end - start, period))
    return {row: sorted(runs, key=lambda r: (r[0], r[2])) for row, runs in found.items()}


def without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by spaces, each run cut to its first period."""
    kept = text.split()
    if runs:
        dropped = np.zeros(len(kept) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        kept = [word for word, cut in zip(kept, np.cumsum(dropped).tolist()) if not cut]
    return b" ".join(kept)


def find_runs(
    documents: DataFrame,
    text_column: str = "text",
    result_column: str = "repetition",
    least_words: int = 24,
    exponent: int = 3,
) -> DataFrame:
    """Add a struct with a text's ``runs`` and ``collapsed_sha256``, the digest of what they leave.

    Words are what ASCII white space separates, numbered from 0. A run has at least
    ``least_words`` words and ``exponent`` times its smallest period; runs are in
    order of start, then period. ``collapsed_sha256`` is of the text without the
    words that lie in some run after its first period, joined by single spaces; a
    text that is null or empty has no runs and collapses to nothing. Texts of any
    length are read whole. Every row stays, repeated ones too. A column already
    called ``result_column`` is replaced.
    """

    @F.arrow_udf(f"struct<runs:{RUNS}, collapsed_sha256:string>")
    def find(texts: pa.Array) -> pa.Array:
        runs, digests = [], []
        for _, content, rows in blocks(texts):
            hashes, _, bounds = words(content, rows)
            found = runs_by_row(hashes, bounds, least_words, exponent)
            whole = content.tobytes()
            for row, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                own = found.get(row, [])
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
                digests.append(hashlib.sha256(without_repeats(whole[a:b], own)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(_RUN)), pa.array(digests, pa.string())], ["runs", "collapsed_sha256"]
        )

    return documents.select(
        *others(documents, result_column), find(quoted(text_column)).alias(result_column)
    )
