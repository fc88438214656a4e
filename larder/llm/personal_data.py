"""Personal data: exact formats, and candidates judged by boosted trees.

Exact formats (e-mail, IP, card and phone numbers) are always reported. Wider
patterns propose further spans that may overlap. Boosted trees, trained on
spans whose format or neighbourhood gives them away, score each proposal by its
shape and context, and a threshold calibrated on all spans, each scored by trees
that had not seen it, selects what is reported. Scoring is an expression, so texts
never leave the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import others, quoted, running

KINDS = ("email", "ip", "card", "phone")
# The possessive forms match what plain greedy ones do, in time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_IP = rf"^{_PART}(?:\.{_PART}){{3}}$"

# Wide proposals: a contact in disguise, a number with separators, an opaque token.
PROPOSALS = {
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\[at\]|\(at\)) ?[A-Za-z0-9-]++"
    r"(?: ?(?:\.|\[dot\]|\(dot\)) ?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}
_CREDENTIAL = r"(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key)[\"' ]{0,2}[:=][\"' ]{0,2}$"
_KEY_FORMAT = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^sk-[A-Za-z0-9]{20}"
_CONTEXT = r"(?i)pass|secret|token|key|tel|phone|fax|call|mail|contact|card|iban|account|ip\b"
CONTEXT_CHARS = 24
# Features take few values, so that all spans can be counted by them: shares of characters
# are rounded to this fraction, and lengths and counts end here.
SHARE_STEPS = 16
MOST_COUNTED = 64
FEATURES = (
    "length", "digits", "capitals", "hex", "marks", "plus", "at", "groups", "context", "assigned",
)


def _last(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


def _matches(text: Column, pattern: str) -> Column:
    """Each match with its place in code points and the text before it, in order."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )
    # A match with the gap before it; added up, they reach from the start of the text.
    spans = F.transform(
        F.filter(parts, lambda part: part["value"].isNotNull()),
        lambda part: F.struct(
            (F.length(part["gap"]) + F.length(part["value"])).alias("end"),
            _last(F.concat(part["gap"], part["value"])).alias("tail"),
            _last(part["gap"]).alias("gap"),
            part["value"].alias("value"),
        ),
    )
    placed = running(
        spans,
        lambda earlier, span: F.struct(
            (earlier["end"] + span["end"]).alias("end"),
            _last(F.concat(earlier["tail"], span["tail"])).alias("tail"),
            span["gap"].alias("gap"),
            span["value"].alias("value"),
        ),
    )

    def with_context(found: Column) -> Column:
        def described(span: Column, i: Column) -> Column:
            earlier = F.coalesce(F.get(found, i - 1)["tail"], F.lit(""))
            return F.struct(
                (span["end"] - F.length(span["value"])).alias("start"),
                span["end"].alias("end"),
                span["value"].alias("value"),
                _last(F.concat(earlier, span["gap"])).alias("before"),
            )

        return F.transform(found, described)

    # The list is named once here, or each item would search the text again.
    return F.get(F.transform(F.array(placed), with_context), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighed(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weighed)
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return F.when(count.between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def exact_spans(text: Column) -> Column:
    """Spans of the exact formats, by start and then by kind."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    digit = text.rlike("[0-9]")
    empty = F.expr("array()").cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def of_kind(rank: int, kind: str) -> Column:
        spans = F.transform(
            F.filter(_matches(text, PATTERNS[kind]), lambda s: _is_valid(kind, s["value"])),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(rank).alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )
        return F.when(needs.get(kind, digit), spans).otherwise(empty)

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def proposed_spans(text: Column) -> Column:
    """Spans of the wide patterns with their features and the text before them."""

    def of_kind(rank: int, kind: str, pattern: str) -> Column:
        def described(s: Column) -> Column:
            value = s["value"]
            before = s["before"]
            size = F.length(value)

            def share(characters: str) -> Column:
                return F.round(F.regexp_count(value, F.lit(characters)) * SHARE_STEPS / size) / SHARE_STEPS

            return F.struct(
                s["start"].alias("start"),
                F.lit(rank).alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                value.alias("value"),
                before.alias("before"),
                F.least(size, F.lit(MOST_COUNTED)).cast("double").alias("length"),
                share("[0-9]").alias("digits"),
                share("[A-Z]").alias("capitals"),
                share("[0-9a-f]").alias("hex"),
                share("[^0-9A-Za-z]").alias("marks"),
                value.startswith("+").cast("double").alias("plus"),
                value.rlike("@|[\\[(]at").cast("double").alias("at"),
                F.least(F.regexp_count(value, F.lit("[0-9]+")), F.lit(MOST_COUNTED)).cast("double").alias("groups"),
                before.rlike(_CONTEXT).cast("double").alias("context"),
                before.rlike("[:=][\"' ]{0,2}$").cast("double").alias("assigned"),
            )

        return F.transform(_matches(text, pattern), described)

    found = [of_kind(r, *p) for r, p in enumerate(PROPOSALS.items(), len(KINDS))]
    return F.when(text.rlike("[0-9@]|[\\[(]at[\\])]"), F.concat(*found))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested conditions, and the score from which a span is reported."""

    trees: tuple[tuple[float, object], ...]
    threshold: float

    def score(self, span: Column) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(span[FEATURES[feature]] <= limit, value(low)).otherwise(value(high))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + F.lit(weight) * value(tree)
        return 1 / (1 + F.exp(-2 * margin))


def _read_trees(description: str) -> tuple[tuple[float, object], ...]:
    """The trees of a fitted model from its printed form."""
    lines = iter(description.splitlines()[1:])

    def node() -> object:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return int(feature), float(limit), low, node()

    trees = []
    for line in lines:
        if found := re.search(r"Tree \d+ \(weight (\S+)\)", line):
            trees.append((float(found[1]), node()))
    return tuple(trees)


def _counted_spans(documents: DataFrame, text_column: str) -> DataFrame:
    """How many proposals of all texts have each label and features, in each of two halves."""
    text = quoted(text_column)

    def described(s: Column) -> Column:
        known = (
            (F.size(exact_spans(s["value"])) > 0)
            | s["value"].rlike(_KEY_FORMAT)
            | s["before"].rlike(_CREDENTIAL)
        )
        return F.struct(
            F.pmod(F.xxhash64(s["value"], s["before"]), F.lit(2)).alias("half"),
            known.cast("double").alias("label"),
            *[s[f].alias(f) for f in FEATURES],
        )

    spans = documents.where(text.isNotNull()).select(
        F.explode(F.transform(proposed_spans(text), described)).alias("span")
    )
    columns = ("half", "label", *FEATURES)
    return spans.select("span.*").groupBy(*columns).agg(F.count("*").cast("double").alias("spans"))


def _fit_trees(counted: DataFrame) -> tuple[tuple[float, object], ...] | None:
    """Boosted trees of all counted spans; None unless there are both kinds."""
    size = counted.agg(F.count("*").alias("rows"), F.count_distinct("label").alias("labels")).first()
    if size["labels"] < 2:
        return None
    # In a fixed order, so that sums and trees are the same each time.
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        counted.coalesce(1).sortWithinPartitions("label", *FEATURES, "half")
    )
    # Spark looks for limits in all rows only if there are no more than the square of the bins.
    bins = max(2 * MOST_COUNTED, math.isqrt(size["rows"]) + 1)
    trees = GBTClassifier(maxIter=8, maxDepth=3, maxBins=bins, stepSize=0.3, seed=1, weightCol="spans")
    return _read_trees(trees.fit(vectors).toDebugString)


def train_span_model(
    documents: DataFrame, text_column: str = "text", least_precision: float = 0.95
) -> SpanModel | None:
    """Fit the trees on proposals whose truth is known, and calibrate the threshold.

    A proposal counts as personal if it covers an exact format, is written like a known
    access key, or is assigned to a credential's name. All proposals of all texts, counted
    by their features, take part in both steps. For the threshold, each half of them is
    scored by trees that learned from the other half; it is the lowest score at which
    ``least_precision`` is reached. The model's own trees learn from both halves. Returns
    None if there is nothing to learn from.
    """
    counted = _counted_spans(documents, text_column).persist()
    try:
        by_score = []
        for half in (0, 1):
            trees = _fit_trees(counted.where(F.col("half") != half))
            if trees is None:
                return None
            by_score += (
                counted.where(F.col("half") == half)
                .groupBy(SpanModel(trees, 1.0).score(F.struct(*FEATURES)).alias("score"))
                .agg(F.sum("spans").alias("spans"), F.sum(F.col("spans") * F.col("label")).alias("personal"))
                .collect()
            )
        trees = _fit_trees(counted)
    finally:
        counted.unpersist()
    personal, spans, threshold = 0.0, 0.0, None
    for row in sorted(by_score, key=lambda r: -r["score"]):
        personal, spans = personal + row["personal"], spans + row["spans"]
        if personal / spans >= least_precision:
            threshold = row["score"]
    return None if threshold is None else SpanModel(trees, threshold - 1e-9)


def _apart(chosen: Column, exact: Column) -> Column:
    """The chosen spans that overlap no exact one.

    Exact spans stand at their start and chosen ones at their end. A chosen span is
    overlapped if an exact one that stands before it reaches beyond its start.
    """
    none = F.lit(None).cast("struct<start:int,rank:int,end:int,kind:string>")
    ends = F.transform(
        chosen,
        lambda s: F.struct(
            s["end"].alias("at"), F.lit(False).alias("exact"), F.lit(0).alias("reach"), s.alias("span")
        ),
    )
    starts = F.transform(
        exact,
        lambda e: F.struct(
            e["start"].alias("at"), F.lit(True).alias("exact"), e["end"].alias("reach"), none.alias("span")
        ),
    )
    reached = running(
        F.array_sort(F.concat(ends, starts)),
        lambda earlier, mark: F.struct(
            mark["at"].alias("at"),
            mark["exact"].alias("exact"),
            F.greatest(earlier["reach"], mark["reach"]).alias("reach"),
            mark["span"].alias("span"),
        ),
    )
    free = F.filter(reached, lambda m: ~m["exact"] & (m["reach"] <= m["span"]["start"]))
    return F.transform(free, lambda m: m["span"])


def find_personal_data(
    documents: DataFrame,
    model: SpanModel | None,
    text_column: str = "text",
    result_column: str = "personal",
) -> DataFrame:
    """Add a struct of ``exact`` and ``all`` spans, lists of (start, rank, end, kind).

    Places are code points, ends are exclusive, and spans are ordered by start.
    ``all`` has the exact spans and the proposals that the model selects, unless
    an exact span overlaps them. Without a model there are only exact spans. Null
    and empty texts have none. Every row stays, and a column already called
    ``result_column`` is replaced.
    """
    text = F.coalesce(quoted(text_column), F.lit(""))
    found = documents.select(
        *others(documents, result_column),
        F.struct(
            exact_spans(text).alias("exact"),
            (proposed_spans(text) if model else F.lit(None)).alias("proposed"),
        ).alias(result_column),
    )
    here = quoted(result_column)
    more = F.expr("array()").cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    if model:
        chosen = F.transform(
            F.filter(here["proposed"], lambda s: model.score(s) >= model.threshold),
            lambda s: F.struct(*[s[f].alias(f) for f in ("start", "rank", "end", "kind")]),
        )
        more = F.coalesce(_apart(chosen, here["exact"]), more)
    return found.select(
        *others(found, result_column),
        F.struct(
            here["exact"].alias("exact"),
            F.array_sort(F.concat(here["exact"], more)).alias("all"),
        ).alias(result_column),
    )


def mask_personal_data(
    documents: DataFrame, model: SpanModel | None, text_column: str = "text"
) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; all rows stay."""
    marked = find_personal_data(documents, model, text_column, "personal spans")
    text = quoted(text_column)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        hidden = F.struct(
            span["end"].alias("at"),
            F.concat(state["text"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("text"),
        )
        inside = F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text")
        )
        return F.when(span["start"] >= state["at"], hidden).otherwise(inside)

    masked = F.aggregate(
        F.col("`personal spans`")["all"],
        start,
        step,
        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    spans = F.size(F.col("`personal spans`")["all"])
    return marked.select(
        *[
            F.when(spans > 0, masked).otherwise(text).alias(text_column)
            if c.lower() == text_column.lower()
            else quoted(c)
            for c in documents.columns
        ]
    )
