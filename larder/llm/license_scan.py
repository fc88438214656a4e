"""Licence detection with ordered signature rules.

A rule is a pattern over the words of a text. It is tried only where its
keyword occurs, and a detection inside a longer one is dropped; between equal
spans the rule that stands first wins. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import others, quoted

# Exact notices, which are always reported: label and words.
NOTICES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Licences: label, a keyword that every mention has, and the words of the name.
NAMES = [
    ("mit", "mit", "mit"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?1(?: [01])?"),
    ("agpl-3", "affero", "gnu affero general public(?: license)?(?: version| v)? ?3"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?v?3"),
    ("lgpl-3", "lesser", "gnu lesser general public(?: license)?(?: version| v)? ?3"),
    ("lgpl-2.1", "lesser", "gnu lesser general public(?: license)?(?: version| v)? ?2 1"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl-3", "gnu", "gnu general public(?: license)?(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "gnu", "gnu general public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("gpl", "gnu", "gnu general public"),
    ("gpl-3", "gpl", "gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", "gpl ?v?2(?: 0)?"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause"),
    ("bsd", "bsd", "(?:new |modified |simplified )?bsd"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version| v)? ?1 1"),
    ("mpl-2", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("cddl", "cddl", "cddl(?: 1(?: [01])?)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib"),
    ("boost-1", "boost", "boost software(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "python software foundation"),
    ("ofl-1.1", "sil", "sil open font(?: license)?(?: version| v)? ?1 1"),
    ("odbl-1", "odbl", "odbl(?: v?1(?: 0)?)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    (
        "cc-by-nc",
        "commons",
        "creative commons attribution non ?commercial(?: [1-4] [05])?",
    ),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] [05])?"),
]

# How a name is used, from the clearest statement to the loosest, with its score.
FORMS = [
    ("spdx license identifier {}", 1.0),
    ("(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?"
     "(?:the |an? )?{}(?: licen[cs]e)?", 0.95),
    ("under the terms (?:and conditions )?of (?:the )?{}(?: licen[cs]e)?", 0.9),
    ("subject to (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.85),
    ("licen[cs]e (?:is )?(?:the )?{}", 0.8),
    ("(?:under|with) (?:the |an? )?{} licen[cs]e", 0.75),
    ("{} licen[cs]e(?:d)?", 0.6),
]

_APART = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_APART}]+"
# Every form and notice has one of these words, and every match its rule's keyword.
_CUE = f"(?i)licen[cs]e|(?<![^{_APART}])(?:under|subject|cc)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, str, str, float, bool]]:
    """Label, keyword, pattern, score and whether it is an exact notice, in order."""
    keywords = {label: keyword for label, keyword, _ in reversed(NAMES)}
    rules = [(label, keywords[label], text, 1.0, True) for label, text in NOTICES.items()]
    for form, score in FORMS:
        for label, keyword, name in NAMES:
            rules.append((label, keyword, form.format(f"(?:{name})"), score, False))
    return rules


def _may_match(text: Column) -> Column:
    """False only for texts that no rule matches; far cheaper than the rules."""
    keywords = "|".join(sorted({rule[1] for rule in signature_rules()}))
    return text.rlike(_CUE) & text.rlike(f"(?i)(?<![^{_APART}])(?:{keywords})")


def _rule_table() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(order).alias("rank"),
                F.lit(label).alias("label"),
                F.lit(f" {keyword}").alias("keyword"),
                F.lit(f"(?<= ){pattern}(?= )").alias("pattern"),
                F.lit(score).alias("score"),
                F.lit(notice).alias("notice"),
            )
            for order, (label, keyword, pattern, score, notice) in enumerate(signature_rules())
        ]
    )


def _places(line: Column, rule: Column) -> Column:
    """Each match of a rule with its first word and the word after its last."""
    marked = F.split(F.regexp_replace(line, rule["pattern"], F.lit("\u0001$0")), " ")
    starts = F.filter(
        F.transform(marked, lambda word, i: F.when(word.startswith("\u0001"), i - 1)),
        lambda i: i.isNotNull(),
    )
    found = F.regexp_extract_all(line, rule["pattern"], F.lit(0))
    return F.zip_with(
        starts,
        found,
        lambda start, match: F.struct(
            start.alias("start"),
            (-start - F.size(F.split(match, " "))).alias("minus_end"),
            rule["rank"].alias("rank"),
            rule["label"].alias("label"),
            rule["score"].alias("score"),
            rule["notice"].alias("notice"),
        ),
    )


def _outermost(found: Column) -> Column:
    """Detections that lie in no other; of equal spans the first rule's stays."""
    ordered = F.array_sort(found)
    start = F.struct(F.lit(0).alias("reach"), F.slice(ordered, 1, 0).alias("kept"))

    def step(state: Column, one: Column) -> Column:
        longer = F.struct(
            (-one["minus_end"]).alias("reach"),
            F.concat(state["kept"], F.array(one)).alias("kept"),
        )
        return F.when(-one["minus_end"] > state["reach"], longer).otherwise(state)

    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def scan_licenses(
    documents: DataFrame, text_column: str = "text", result_column: str = "licenses"
) -> DataFrame:
    """Add a struct with the licences that a text names.

    ``n_words``; ``notices``, every place of an exact notice; ``detections``, the
    outermost matches of all rules. Both are lists of (start, end, label, score)
    with places in words from 0. Words are runs of letters and digits, ASCII
    capitals count as small letters, and every character outside ASCII is a
    letter. Null and empty texts have no words and empty lists. Every row stays,
    and a column already called ``result_column`` is replaced.
    """
    text = F.coalesce(quoted(text_column), F.lit(""))
    kept = others(documents, result_column)
    small = F.translate(text, _UPPER, _LOWER)
    line = F.concat(
        F.lit(" "), F.array_join(F.regexp_extract_all(small, F.lit(_WORD), F.lit(0)), " "), F.lit(" ")
    )
    scanned = documents.select(
        *kept,
        F.struct(
            F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
            F.when(_may_match(text), line).alias("line"),
        ).alias(result_column),
    )
    here = quoted(result_column)
    tried = F.filter(
        _rule_table(),
        lambda r: F.contains(here["line"], r["keyword"]) & F.rlike(here["line"], r["pattern"]),
    )
    found = F.flatten(F.transform(tried, lambda r: _places(here["line"], r)))
    scanned = scanned.select(
        *others(scanned, result_column),
        F.struct(
            here["n_words"].alias("n_words"), F.when(here["line"].isNotNull(), found).alias("found")
        ).alias(result_column),
    )

    def told(places: Column) -> Column:
        return F.coalesce(
            F.transform(
                places,
                lambda d: F.struct(
                    d["start"].alias("start"),
                    (-d["minus_end"]).alias("end"),
                    d["label"].alias("label"),
                    d["score"].alias("score"),
                ),
            ),
            F.expr("array()"),
        )

    return scanned.select(
        *others(scanned, result_column),
        F.struct(
            here["n_words"].alias("n_words"),
            told(F.filter(here["found"], lambda d: d["notice"])).alias("notices"),
            told(_outermost(here["found"])).alias("detections"),
        ).alias(result_column),
    )
