"""Spelling variants: words that one letter more, less or different tells apart.

All words together make up a trie, kept as a distributed table of edges. The search
for a word's neighbours has states: the word, how much of it is read and the node
reached. A first join spends the one edit, at every place where the trie allows it;
each further join takes all states a level of a few letters down. States that reach
the end of a word have found a neighbour.

Near the root almost every word would branch into every letter. But an edit lies in
one half of a word, so the other half can be followed without a branch: words are
also entered backwards, and edits are spent from the middle on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from larder.llm.columns import quoted
from larder.llm.text_arrays import scramble
from larder.sources.workspace import Workspace

WORD = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Longer words are compared by hashes of what is left without each letter.
MOST_LEVELS = 32
# Letters that an edge shows beyond its own; a level has one more.
AHEAD = 3
_FORWARD, _BACKWARD, _END = ">", "<", "."
_FACTOR = 0x9E3779B97F4A7C15


def words_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``word``, one row for each run of Latin letters; A-Z are lower-cased.

    Null and empty texts have no words. Other capitals stay as they are.
    """
    found = documents.select(
        quoted(id_column).alias("doc_id"),
        F.explode(F.regexp_extract_all(quoted(text_column), F.lit(WORD))).alias("word"),
    )
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER))
    return found.select("doc_id", lower.otherwise(F.col("word")).alias("word"))


def _edges(strings: DataFrame) -> DataFrame:
    """The trie below the middle of each string: ``node``, a ``letter`` after it and what is ``ahead``.

    A node is the text that leads to it. An edge shows the letters that follow its
    own, so that a search takes only edges on which it can go on.
    """
    at = F.explode(F.sequence(F.floor((F.length("string") - 1) / 2).cast("int"), F.length("string") - 1))
    nodes = strings.select("string", at.alias("depth"))
    return nodes.select(
        F.substring("string", F.lit(1), F.col("depth")).alias("node"),
        F.substring("string", F.col("depth") + 1, F.lit(1)).alias("letter"),
        F.substring("string", F.col("depth") + 2, F.lit(AHEAD)).alias("ahead"),
    ).distinct()


def _edited_states(strings: DataFrame, edges: DataFrame) -> DataFrame:
    """Spend the edit at every place of the second half: a letter more, or a lesser one instead.

    A letter less, or a greater one, is the same pair seen from the other word.
    """
    letters = F.length("string") - 2
    half = F.when(F.startswith("string", F.lit(_FORWARD)), F.floor(letters / 2)).otherwise(F.ceil(letters / 2))
    places = F.explode(F.sequence((half + 1).cast("int"), F.length("string") - 1))
    states = strings.select("string", places.alias("place"))
    states = states.select("string", "place", F.explode(F.array(F.lit(0), F.lit(1))).alias("replaced"))
    read = F.col("place") + F.col("replaced")
    states = states.where(read < F.length("string")).select(
        "string",
        "replaced",
        read.alias("read"),
        F.substring("string", F.lit(1), F.col("place")).alias("node"),
        F.substring("string", F.col("place") + 1, F.lit(1)).alias("own"),
        F.substring("string", read + 1, F.lit(AHEAD)).alias("ahead"),
    )
    # A letter put before its like is the same as one put after it.
    fits = F.when(F.col("replaced") == 1, F.col("letter") < F.col("own")).otherwise(F.col("letter") != F.col("own"))
    return (
        states.join(edges.where(F.col("letter") != _END), ["node", "ahead"])
        .where(fits)
        .select(
            "string",
            F.concat("node", "letter", "ahead").alias("node"),
            (F.col("read") + F.length("ahead")).alias("read"),
        )
    )


def _neighbours_by_trie(words: DataFrame, space: Workspace) -> DataFrame:
    """``word`` and ``near`` for all pairs of words that one edit tells apart, both ways."""
    strings = words.select(
        F.explode(
            F.array(
                F.concat(F.lit(_FORWARD), "word", F.lit(_END)),
                F.concat(F.lit(_BACKWARD), F.reverse("word"), F.lit(_END)),
            )
        ).alias("string")
    )
    edges = space.keep(_edges(strings))
    paths = edges.select("node", F.concat("letter", "ahead").alias("path"))
    states = space.keep(_edited_states(strings, edges))
    at_end = F.col("read") == F.length("string")
    found = states.where(at_end)
    while not (going := states.where(~at_end)).isEmpty():
        path = F.substring("string", F.col("read") + 1, F.lit(AHEAD + 1))
        further = going.withColumn("path", path).join(paths, ["node", "path"])
        states = space.keep(
            further.select(
                "string", F.concat("node", "path").alias("node"), (F.col("read") + F.length("path")).alias("read")
            )
        )
        found = found.unionByName(states.where(at_end))

    def word(string):
        letters = F.substring(string, F.lit(2), F.length(string) - 2)
        return F.when(F.startswith(string, F.lit(_FORWARD)), letters).otherwise(F.reverse(letters))

    pairs = found.select(word(F.col("string")).alias("word"), word(F.col("node")).alias("near"))
    return pairs.union(pairs.select("near", "word"))


@F.arrow_udf(ArrayType(LongType()))
def _shortened(words: pa.Array) -> pa.Array:
    """The hash of each word, then of the word without its first letter, its second, and so on."""
    result = []
    for word in words.to_pylist():
        letters = scramble(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
        powers = np.full(len(letters) + 1, _FACTOR, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        before = np.append(np.uint64(0), np.cumsum(letters * powers[1:]))
        closer = np.append(np.uint64(0), np.cumsum(letters[1:] * powers[1:-1]))
        without = before[:-1] + closer[-1] - closer
        result.append(np.append(before[-1], without).view(np.int64).tolist())
    return pa.array(result, pa.list_(pa.int64()))


def _neighbours_by_hash(words: DataFrame) -> DataFrame:
    """The same pairs for words of any length; a shared hash stands for few words."""
    keys = words.select("word", F.posexplode(_shortened("word")).alias("place", "key"))
    near = keys.withColumnRenamed("word", "near")
    replaced = keys.where("place > 0").join(near, ["place", "key"]).where("word <> near").select("word", "near")
    longer = keys.where("place = 0").drop("place").join(near.where("place > 0").drop("place"), "key")
    longer = longer.select("word", "near")
    return replaced.union(longer).union(longer.select("near", "word"))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_uses: int = 3) -> DataFrame:
    """Group the spellings of a corpus.

    ``words`` has a column ``word`` with a row for each use, such as ``words_of``
    gives. Words of fewer letters or uses, and nulls, are left out. One row for each
    word: ``n`` uses; ``n_near``, the words that one inserted, deleted or replaced code
    point leads to; ``form`` and ``form_n``, the one of them with most uses (of several
    the first by code point) if it has at least twice as many as the word, else null;
    and ``root``, the last word that following forms leads to, or the word itself.
    """
    space = Workspace(words.sparkSession, "spelling")
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    # One condition on both, or Spark would test the length of every use, and work out each word twice.
    counted = space.keep(counted.where(F.when(F.col("n") >= least_uses, F.length("word") >= least_letters)))
    pairs = _neighbours_by_trie(counted.where(F.length("word") <= MOST_LEVELS), space)
    pairs = pairs.union(_neighbours_by_hash(counted.where(F.length("word") >= MOST_LEVELS))).distinct()

    uses = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The least of (-uses, word) is the most used word, the first of several.
    best = pairs.join(uses, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    known = counted.join(best, "word", "left")
    follows = -F.col("best.less") >= 2 * F.col("n")
    known = space.keep(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(follows, F.col("best.near")).alias("form"),
            F.when(follows, -F.col("best.less")).alias("form_n"),
        )
    )
    # Uses double at each step, so chains are short; each round doubles how far they are followed.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left")
        roots = space.keep(roots.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    result = known.join(roots.drop("moved"), "word", "left")
    return space.finish(
        result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
