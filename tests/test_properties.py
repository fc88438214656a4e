"""Property tests: the Spark operators against plain-Python versions of the same rules."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.functions.expressions import TRIM_CHARACTERS, rounded_percentage
from larder.operators.ingredients import recipe_ingredients

PIECES = st.sampled_from(
    ["en:salt", "en: sugar", "salt", "en:", "", " ", "en:green:tea", "fr:sel", "Salt", "en:oats, chopped", " en:milk ", "\t"]
)


def _python_split(text):
    if text is None:
        return []
    out = []
    for piece in text.replace("[", "").replace("]", "").split(","):
        tag = piece.replace('"', "").strip(TRIM_CHARACTERS)
        if tag != "":
            out.append((tag, tag.replace("en:", "")))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=6), min_size=1, max_size=5), st.sampled_from([", ", ","]))
def test_recipe_split_matches_python(spark, recipes, separator):
    texts = ["[" + separator.join(f'"{p}"' for p in items) + "]" for items in recipes] + [None, "[]"]
    rows = [(i, f"r{i}", None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, name string, url string, ingredients string")
    got = sorted(
        (r["recipe_id"], r["ingredient_tag"], r["normalized_ingredient"])
        for r in recipe_ingredients(df).collect()
    )
    expected = sorted((i, tag, norm) for i, t in enumerate(texts) for tag, norm in _python_split(t))
    assert got == expected


def _python_percentage(part, total):
    if total == 0:
        return None
    scaled = 100.0 * part / total * 100.0
    return math.floor(scaled + 0.5) / 100.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50000), st.integers(0, 50000)), min_size=1, max_size=30))
def test_percentage_matches_python(spark, pairs):
    pairs = [(min(a, b), max(a, b)) for a, b in pairs]
    df = spark.createDataFrame(pairs, "part bigint, total bigint")
    got = [r[0] for r in df.select(rounded_percentage("part", "total")).collect()]
    assert got == [_python_percentage(a, b) for a, b in pairs]
