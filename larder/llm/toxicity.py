"""Toxic passages: the stretches of a text whose words speak most for toxicity.

Each word weighs as its log-odds between toxic and other labelled texts, with a
Dirichlet prior that draws rare words towards zero. One linear scan finds every
maximal stretch of positive weight. How high such stretches come by chance in a
harmless text of the same length follows an extreme-value law; it tells which
stretches are significant and joins them into one score for the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import others, quoted
from larder.llm.text_arrays import LETTER_VALUES, blocks, hash_runs, scramble, word_starts

# Word weights are kept in a table of fixed size, so the model does not grow with the corpus.
BUCKETS = 1 << 20
# A fit reads at most this many labelled texts of either kind, those of least id hash.
MOST_LABELLED = 20_000
# Pseudo-words of the prior, spread over words by their frequency, and evenly over words.
PRIOR_WORDS, EVEN_PRIOR = 20_000.0, 0.05
# Standard errors by which a weight is drawn towards zero, and what each word costs.
CAUTION, WORD_COST = 1.0, 0.05
# A passage is significant if harmless texts have fewer than this many as high.
MOST_EXPECTED = 0.01
_EULER = 0.5772156649

PASSAGES = "array<struct<start:int, end:int, score:double, expected:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the law of chance maxima (rate and scale), and the final curve."""

    weights: np.ndarray
    rate: float
    scale: float
    offset: float
    slope: float


def word_buckets(content: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and start of each word, and each row's first word; case and punctuation do not count."""
    starts = word_starts(content, rows)
    hashes = scramble(hash_runs(content, starts, LETTER_VALUES))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), starts, np.searchsorted(starts, rows)


def log_odds(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The weight of each bucket from its counts in toxic and in other texts."""
    prior = PRIOR_WORDS * (toxic + other) / max(1.0, (toxic + other).sum()) + EVEN_PRIOR
    a, b = toxic + prior, other + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = CAUTION * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0) - WORD_COST


def chance_rate(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of ``sum(shares * exp(rate * weights)) = 1``."""
    low, high = 0.0, 1.0
    while (shares * np.exp(high * weights)).sum() < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        if (shares * np.exp(middle * weights)).sum() < 1:
            low = middle
        else:
            high = middle
    return high


def best_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first word, end (exclusive) and sum, in order.

    Each is the highest-scoring stretch of what its higher neighbours leave, and
    none can gain by being longer or shorter. Takes time linear in the words.
    """
    after = np.cumsum(weights)
    gains = np.flatnonzero(weights > 0)
    # Sum before and after each segment, its words, and the nearest earlier segment
    # that starts from a lower sum.
    found: list[tuple[float, float, int, int, int]] = []
    for place, before, reach in zip(
        gains.tolist(), (after[gains] - weights[gains]).tolist(), after[gains].tolist()
    ):
        start, at = place, len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= reach:
                break
            before, _, start, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((before, reach, start, place + 1, at))
    return [(start, end, reach - before) for before, reach, start, end, _ in found]


def evidence(scores: list[float], size: int, rate: float, scale: float) -> float:
    """How improbable the highest segments are together: minus the log of the chance.

    For the sum x of r normalised scores, the chance is x^(r-1) / (r! (r-1)! e^x).
    """
    chance = math.log(scale * max(size, 1))
    best, total = 0.0, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        gain = rate * score - chance
        if r == 1:
            best = gain
        if gain <= 0:
            break
        total += gain
        joint = total - (r - 1) * math.log(max(total, 1.0)) + math.lgamma(r + 1) + math.lgamma(r)
        best = max(best, min(joint, total))
    return best


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, with both kinds weighing the same."""
    if not len(values) or toxic.all() or not toxic.any():
        return -4.0, 0.5
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    inputs = np.stack([np.ones(len(values)), values])
    found = np.array([-1.0, 0.1])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        slope = inputs @ (share * (toxic - guess)) - [0, 1e-3 * found[1]]
        bend = (inputs * (share * guess * (1 - guess))) @ inputs.T + 1e-3 * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(found[0]), float(max(found[1], 1e-3))


def _squash(value: float) -> float:
    return 1 / (1 + math.exp(-min(30.0, max(-30.0, value))))


def _labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    most_labelled: int,
) -> DataFrame:
    """``text``, ``toxic`` and ``tests``: whether the text serves the curve, not the weights."""
    marked = (
        labels.where(quoted(label_column).isin(0, 1) & quoted(id_column).isNotNull())
        .groupBy(quoted(id_column).alias("id"))
        .agg(F.max(quoted(label_column) == 1).alias("toxic"))
    )
    order = F.xxhash64("id"), F.col("id")
    kinds = [marked.where(kind).orderBy(*order).limit(most_labelled) for kind in ("toxic", "NOT toxic")]
    texts = documents.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    texts = texts.where("text IS NOT NULL").join(F.broadcast(kinds[0].union(kinds[1])), "id")
    # Of equal texts only one is learned from; a copy must not outvote other texts.
    first = texts.groupBy(F.xxhash64("text").alias("digest")).agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"))
    first = first.select("id", "toxic", (F.pmod("digest", F.lit(4)) == 0).alias("tests"))
    return texts.drop("toxic").join(F.broadcast(first), "id")


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_labelled: int = MOST_LABELLED,
) -> ToxicityModel:
    """Fit word weights and the score's scale to labelled texts.

    ``labels`` has the documents' ids and 1 for toxic, 0 for harmless; other values
    and nulls do not count, and of several labels of one id the toxic one does. Three
    quarters of a sample of at most ``most_labelled`` texts of either kind give the
    weights, the rest the curve. Without labelled texts no word weighs anything.
    """
    sample = _labelled_sample(documents, labels, id_column, text_column, label_column, most_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            kind = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, content, rows in blocks(batch.column("text")):
                found, _, bounds = word_buckets(content, rows)
                of_word = np.repeat(kind[first : first + len(rows) - 1], np.diff(bounds))
                np.add.at(counts, (of_word, found), 1)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[1][used]), pa.array(counts[0][used])],
            names=["bucket", "toxic", "other"],
        )

    counted = sample.where("NOT tests").select("text", "toxic").mapInArrow(
        count, "bucket long, toxic long, other long"
    )
    # One row for each bucket at most, whatever the size of the corpus.
    table = counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    toxic, other = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[table["bucket"].to_numpy()] = table["toxic"].to_numpy()
    other[table["bucket"].to_numpy()] = table["other"].to_numpy()
    weights = log_odds(toxic, other)
    shares = (other + EVEN_PRIOR) / (other + EVEN_PRIOR).sum()
    rate = chance_rate(weights, shares)
    weights = weights.astype(np.float32)

    @F.arrow_udf("struct<n_words:int, scores:array<double>>")
    def segments(texts: pa.Array) -> pa.Array:
        found = []
        for _, content, rows in blocks(texts):
            words, _, bounds = word_buckets(content, rows)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                scores = [s for _, _, s in best_segments(weights[words[a:b]].astype(float))]
                found.append({"n_words": b - a, "scores": scores})
        return pa.array(found, pa.struct([("n_words", pa.int32()), ("scores", pa.list_(pa.float64()))]))

    # At most a quarter of the bounded sample: how high chance goes, then the curve.
    tested = sample.where("tests").select("toxic", segments("text").alias("found")).where("found.n_words > 0")
    tested = tested.select("toxic", "found.n_words", "found.scores").collect()
    tops = [rate * max(r["scores"], default=0.0) - math.log(r["n_words"]) for r in tested if not r["toxic"]]
    scale = math.exp(np.mean(tops) - _EULER) if tops else 1.0
    values = np.array([evidence(r["scores"], r["n_words"], rate, scale) for r in tested])
    offset, slope = fit_curve(values, np.array([r["toxic"] for r in tested], bool))
    return ToxicityModel(weights, rate, scale, offset, slope)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    result_column: str = "toxicity",
) -> DataFrame:
    """Add a struct with each text's ``score``, 0 to 1, and its toxic ``passages``.

    A passage has its place in code points (end exclusive), the sum of its words'
    weights, and how many as high a harmless text of this length is expected to
    have. Texts of any length are read whole. A text that is null or has no words
    has no passages and the lowest score. Every row stays, repeated ones too. A
    column already called ``result_column`` is replaced.
    """
    weights, rate, scale = model.weights, model.rate, model.scale

    def passages(text: np.ndarray, starts: np.ndarray, found, chance: float) -> list[dict]:
        points = np.cumsum((text & 0xC0) != 0x80)
        gaps = np.append(np.flatnonzero(np.isin(text, list(b" \t\n\v\f\r"))), len(text))
        told = []
        for first, end, score in found:
            last = gaps[np.searchsorted(gaps, starts[end - 1])]
            expected = math.exp(chance - rate * score)
            told.append(
                {
                    "start": int(points[starts[first]]) - 1,
                    "end": int(points[last - 1]),
                    "score": score,
                    "expected": expected,
                }
            )
        return told

    @F.arrow_udf(f"struct<score:double, passages:{PASSAGES}>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for _, content, rows in blocks(texts):
            words, starts, bounds = word_buckets(content, rows)
            weighed = weights[words].astype(float)
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                found = best_segments(weighed[a:b])
                known = evidence([s for _, _, s in found], b - a, rate, scale) if b > a else -math.inf
                scores.append(_squash(model.offset + model.slope * known))
                chance = math.log(scale * max(b - a, 1))
                found = [s for s in found if chance - rate * s[2] < math.log(MOST_EXPECTED)]
                text = content[rows[i] : rows[i + 1]]
                spans.append(passages(text, starts[a:b] - rows[i], found, chance) if found else [])
        passage = pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(spans, pa.list_(passage))], ["score", "passages"]
        )

    return documents.select(
        *others(documents, result_column), judge(quoted(text_column)).alias(result_column)
    )
