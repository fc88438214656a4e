"""Document fingerprints from the words that follow common words.

Every common word is an anchor; the next few words that are not common form a
chain, and the set of a text's chains is its fingerprint. Running prose is full
of anchors while menus and link lists are not, so the fingerprint follows the
prose. Two fingerprints are as alike as the Jaccard similarity of their sets.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.columns import quoted

# Articles, prepositions, pronouns and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = frozenset(
    """
    a an and are as at be but by for from has have in is it not of on or that the this to was
    with
    als auf das dem den der des die ein eine er für ist im mit nicht sich sie und von war zu zum
    au aux avec ce dans de des elle en est et il la le les ne par pas pour que qui sur un une
    como con del el es esta la las lo los más no para por que se su sus un una y
    """.split()
)
CHAIN_WORDS = 3
_WORD = re.compile(r"\w+")


def spot_hashes(text: str | None) -> np.ndarray:
    """The sorted distinct 32-bit hashes of a text's chains.

    A chain at the end of a text may be shorter. A text without any common word
    starts a chain at each of its words. Null and texts without words have none.
    """
    found = _WORD.findall(text.lower()) if text else []
    places, content = [], []
    for word in found:
        if word in COMMON_WORDS:
            places.append(len(content))
        else:
            content.append(word)
    if not places:
        places = range(len(content))
    elif not content:
        content = found
    chains = {" ".join(content[i : i + CHAIN_WORDS]) for i in places if i < len(content)}
    hashes = [xxhash.xxh32_intdigest(chain) for chain in chains]
    return np.unique(np.array(hashes, np.uint32))


def pack(hashes: np.ndarray) -> str:
    """A fingerprint as text, from which ``unpack`` gives the hashes back."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity; 0 without a comparison if the sizes rule out ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(left), len(right)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / (small + large - both)


def with_next_text(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id and text with the text of the next id; the last meets the first.

    Ids are cut into a few ranges for each shuffle partition. A range also gets
    the first document of the next one, and a window runs inside each range: one
    shuffle of the texts, and no task holds more than its ranges. Ids are
    integers; null ids come first, equal ids are ordered by text. Null texts are
    empty. Every row stays.
    """
    spark = documents.sparkSession
    pieces = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        quoted(id_column).cast("long").alias("id"),
        F.coalesce(quoted(text_column), F.lit("")).alias("text"),
        F.coalesce(quoted(id_column).cast("long"), F.lit(-(2**63))).alias("place"),
    )
    shares = [i / pieces for i in range(1, pieces)]
    cuts = rows.select(F.percentile_approx("place", shares, 100 * pieces)).first()[0] or []
    limits = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, places.to_numpy(), "right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("place"))
    firsts = ranged.groupBy("range").agg(F.min("place").alias("place")).sort("range").collect()
    before = [(first["place"], firsts[i - 1]["range"]) for i, first in enumerate(firsts)]
    neighbours = spark.createDataFrame(before, "place long, into int")
    guests = rows.join(F.broadcast(neighbours), "place").select(
        "id", "text", "place", F.col("into").alias("range"), F.lit(True).alias("guest")
    )
    order = Window.partitionBy("range").orderBy("guest", "place", "text")
    return (
        ranged.withColumn("guest", F.lit(False))
        .unionByName(guests)
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("guest"))
        .select("id", "text", "next_text")
    )


def compare_with_edits(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprint each text and an edited one, to see how well fingerprints hold.

    The edited text has its last quarter replaced by the start of the next
    document. ``near_edited`` and ``near_next`` are the likeness of the text's
    fingerprint to those of the edited text and of the next document.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following, following_hashes = None, None
        for batch in batches:
            rows = []
            for row_id, text, next_text in zip(batch["id"], batch["text"], batch["next_text"]):
                own = following_hashes if text == following else spot_hashes(text)
                following, following_hashes = next_text, spot_hashes(next_text)
                quarter = len(text) // 4
                edited = text[: len(text) - quarter] + next_text[:quarter]
                changed = spot_hashes(edited)
                rows.append(
                    (
                        row_id,
                        len(text),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        pack(own),
                        pack(changed),
                        likeness(own, changed),
                        likeness(own, following_hashes),
                    )
                )
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    columns += ["near_edited", "near_next"]
    return with_next_text(documents, id_column, text_column).mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprint(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
    """Ids with the fingerprint of each text, one row for each row."""

    @F.pandas_udf("string")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pack(spot_hashes(text)))

    return documents.select(
        quoted(id_column).alias("id"), packed(quoted(text_column)).alias("fingerprint")
    )


def matching_fingerprints(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of distinct fingerprints whose likeness is at least ``least``.

    ``prints`` has a column ``fingerprint``; equal fingerprints count once, and
    empty ones match nothing. Sets are partitioned by length so that only equal
    or neighbouring lengths meet. Within a partition, two sets meet if they share
    one of their rarest chains, and lengths and places rule out most of the rest
    before the sets are compared.
    """

    @F.pandas_udf("array<long>")
    def chains(packed: pd.Series) -> pd.Series:
        return packed.map(lambda text: unpack(text).astype(np.int64))

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(unpack(a), unpack(b), least) for a, b in zip(left, right)])

    step = float(-np.log(least)) if least < 1 else 1.0
    sets = prints.select("fingerprint").where("fingerprint <> ''").distinct()
    spots = sets.select("fingerprint", F.explode(chains("fingerprint")).alias("chain"))
    rarity = spots.groupBy("chain").agg(F.count("*").alias("texts"))
    own = Window.partitionBy("fingerprint")
    ranked = (
        spots.join(rarity, "chain")
        .withColumn("size", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("texts", "chain")))
        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least) + 1)
        .where("texts > 1")
        .withColumn("band", F.floor(F.log("size") / step))
    )
    left = ranked.select(
        "chain", "band", *[F.col(c).alias(f"left_{c}") for c in ("fingerprint", "size", "place")]
    )
    right = ranked.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))
    shared = 1 + F.least(F.expr("left_size - left_place"), F.expr("size - place"))
    first = F.struct("left_size", "left_fingerprint") < F.struct("size", "fingerprint")
    return (
        left.join(right, ["chain", "band"])
        .where(first & (F.col("left_size") >= least * F.col("size")))
        .where(shared >= least * (F.col("left_size") + F.col("size") - shared))
        .select("left_fingerprint", F.col("fingerprint").alias("right_fingerprint"))
        .distinct()
        .withColumn("likeness", compare("left_fingerprint", "right_fingerprint"))
        .where(F.col("likeness") >= least)
    )
