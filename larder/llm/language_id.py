"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each
language, labelled texts make up a raw-content dictionary for zstandard; a
text gets the language whose dictionary leaves the fewest bytes, and is
rejected where the runner-up comes too close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.columns import others, quoted

UNKNOWN = "und"
PIECE_CHARS = 2000
# Too short a text is stored as it is, whatever the dictionary. Between runs of digits,
# which no dictionary has, it is always compressed, and its matches show in the size.
SHORT_CHARS = 64
_CARRIER = "0" * 200, "1" * 200
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LETTER = regex.compile(r"\p{L}")
LABEL_TYPE = "language string, score double, accepted boolean"


def _plain(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower())


def learn_dictionaries(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 200,
    dictionary_chars: int = 40_000,
    most_languages: int = 500,
) -> dict[str, bytes]:
    """One dictionary for each language from a bounded sample of labelled texts.

    The sample is the ``documents_per_language`` texts of smallest hash, of
    which each gives its share of ``dictionary_chars`` from its start. Rows
    without a text or a language are left out. More than ``most_languages``
    labels raise ValueError.
    """
    share = dictionary_chars // documents_per_language
    texts = labelled.select(
        quoted(language_column).alias("language"), quoted(text_column).alias("text")
    ).dropna()
    # Only hashes and short starts are ranked, and Spark cuts each task's rows before the shuffle.
    starts = texts.select(
        "language",
        F.xxhash64("text").alias("place"),
        F.substring("text", 1, 4 * share).alias("start"),
    )
    nearest = Window.partitionBy("language").orderBy("place", "start")
    rows = (
        starts.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= documents_per_language)
        .groupBy("language")
        .agg(F.array_sort(F.collect_list(F.struct("place", "start"))).alias("sample"))
        .limit(most_languages + 1)
        .collect()
    )
    if len(rows) > most_languages:
        raise ValueError(f"more than {most_languages} languages in column {language_column}")
    dictionaries = {}
    for row in sorted(rows, key=lambda r: r["language"]):
        longest = max(share, dictionary_chars // len(row["sample"]))
        joined = " ".join(_plain(s["start"])[:longest] for s in row["sample"])
        if joined.strip():
            dictionaries[row["language"]] = joined.encode()
    return dictionaries


class CompressionClassifier:
    """Sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        # Matches from four bytes on: word endings tell related languages apart.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            window_log=17,
            hash_log=15,
            chain_log=15,
            search_log=3,
            write_content_size=0,
        )
        self.languages = list(dictionaries)
        self.compressors = []
        for content in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            shared.precompute_compress(compression_params=settings)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)
            )
        self.without = zstandard.ZstdCompressor(compression_params=settings)

    def label(self, text: str | None) -> tuple[str, float]:
        """The language and its margin: the share of bytes saved over the runner-up."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        plain = _plain(text)
        if len(plain) <= SHORT_CHARS:
            plain = plain.join(_CARRIER)
        # Pieces keep a long text from becoming its own dictionary.
        pieces = [
            plain[i : i + PIECE_CHARS].encode() for i in range(0, len(plain), PIECE_CHARS)
        ]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        if len(sizes) == 1:
            sizes.append(sum(len(self.without.compress(p)) for p in pieces))
        best = min(range(len(self.languages)), key=sizes.__getitem__)
        runner_up = min(size for i, size in enumerate(sizes) if i != best)
        return self.languages[best], max(0.0, 1 - sizes[best] / runner_up)


def identify_languages(
    documents: DataFrame,
    dictionaries: dict[str, bytes],
    text_column: str = "text",
    result_column: str = "identified",
    least_margin: float = 0.002,
) -> DataFrame:
    """Add a struct with the language, its score and whether it is accepted.

    Every row stays, repeated ones too. The score is the margin over the second
    best language, 0 to 1. A text that is null or has no letter, or any text if
    no dictionary was learned, is ``und`` with score 0 and not accepted; neither
    is a text whose margin is under ``least_margin``. A tie goes to the language
    that comes first by code point. A column already called ``result_column`` is
    replaced.
    """

    @F.arrow_udf(LABEL_TYPE)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            # One text at a time becomes a Python string, not the whole batch.
            found = [classifier.label(text.as_py()) for text in texts]
            columns = {
                "language": pa.array([language for language, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
                "accepted": pa.array([x != UNKNOWN and score >= least_margin for x, score in found], pa.bool_()),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), names=list(columns))

    # Spark repeats a deterministic function for each later use of its fields.
    once = label.asNondeterministic()
    return documents.select(
        *others(documents, result_column), once(quoted(text_column)).alias(result_column)
    )
