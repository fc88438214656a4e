"""Runs of words, spelling variants and toxic passages, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from larder.llm import spelling_variants, text_arrays, toxicity, word_runs

PROSE = "the old mill by the river was sold to a baker who came from the north in spring".split()


def test_a_phrase_said_over_and_over_is_one_run(spark):
    chorus = "row your boat now".split()
    long = [f"word{i}" for i in range(30_000)] + chorus * 9
    rows = {
        "once": " ".join(PROSE),
        "often": " ".join([*PROSE, *chorus * 7, "row", "your", "end"]),
        "few words": " ".join(chorus * 5),
        "same word": " ".join(["so"] * 30),
        "long": " ".join(long),
        "gaps": " \n\t",
        "empty": "",
        "null": None,
    }
    table = spark.createDataFrame([*rows.items(), ("once", rows["once"])], "id string, text string")
    table = table.selectExpr("*", "1 AS repetition")
    found = word_runs.find_runs(table).collect()
    assert len(found) == len(rows) + 1
    runs = {r["id"]: [tuple(x) for x in r["repetition"]["runs"]] for r in found}
    start = len(PROSE)
    assert runs == {
        **dict.fromkeys(rows, []),
        "often": [(start, 30, 4)],
        "same word": [(0, 30, 1)],
        "long": [(30_000, 36, 4)],
    }
    left = {r["id"]: r["repetition"]["collapsed_sha256"] for r in found}
    assert left["often"] == hashlib.sha256(" ".join([*PROSE, *chorus, "end"]).encode()).hexdigest()
    assert left["null"] == left["empty"] == left["gaps"] == hashlib.sha256(b"").hexdigest()
    assert left["same word"] == hashlib.sha256(b"so").hexdigest()


def test_runs_of_random_words_are_all_found():
    chance = random.Random(5)
    for _ in range(400):
        words = []
        for _ in range(chance.randint(1, 5)):
            phrase = [chance.randrange(3) for _ in range(chance.randint(1, 9))]
            words += (phrase * 9)[: chance.randint(1, 50)]
        expected = {}
        for period in range(1, len(words) // 2 + 1):
            start = 0
            for end in range(period, len(words) + 1):
                if end == len(words) or words[end] != words[end - period]:
                    if end - start >= 2 * period:
                        expected.setdefault((start, end), period)
                    start = end - period + 1
        found = word_runs.runs_of(words, 2)
        assert {(start, end): period for (start, period), end in found.items()} == expected


def variants(spark, uses):
    rows = [(word,) for word, n in uses.items() for _ in range(n)]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    return {r["word"]: (r["form"], r["root"], r["n_near"]) for r in found}


def test_spellings_follow_the_more_frequent_word(spark):
    long = "a" * 20 + "b" * 60
    found = variants(
        spark,
        {
            "colour": 12, "colours": 6, "coloúrs": 3, "color": 5, "xcolour": 3, "olour": 3,
            "unlike": 4, "rarely": 2, "four": 9, long: 6, long[1:]: 3, long[:30] + "c" + long[31:]: 3,
            "bookkeeper": 8, "bookeeper": 4, None: 5,
        },
    )
    assert found == {
        "colour": (None, "colour", 4),
        "colours": ("colour", "colour", 2),
        "coloúrs": ("colours", "colour", 1),
        "color": ("colour", "colour", 1),
        "xcolour": ("colour", "colour", 1),
        "olour": ("colour", "colour", 1),
        "unlike": (None, "unlike", 0),
        long: (None, long, 2),
        long[1:]: (long, long, 1),
        long[:30] + "c" + long[31:]: (long, long, 1),
        "bookkeeper": (None, "bookkeeper", 1),
        "bookeeper": ("bookkeeper", "bookkeeper", 1),
    }


def test_words_at_the_length_where_the_search_changes(spark):
    edge = "abcdefghijklmnopqrstuvwxyzabcdef"
    assert len(edge) == spelling_variants.MOST_LEVELS
    found = variants(spark, {edge: 8, edge[1:]: 3, edge + "x": 3, "z" + edge[1:]: 3})
    assert {word: near for word, (_, _, near) in found.items()} == {
        edge: 3, edge[1:]: 2, edge + "x": 1, "z" + edge[1:]: 2,
    }


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Don't GO, Élan naïve 3rd\nŁódź"), (2, None), (3, ""), (None, "Null")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in spelling_variants.words_of(table).collect()]
    assert found == [
        *[(1, w) for w in ("don", "t", "go", "Élan", "naïve", "rd", "ód")],
        (None, "null"),
    ]
    assert spelling_variants.spelling_variants(spelling_variants.words_of(table)).collect() == []


@pytest.fixture(scope="module")
def model(spark):
    """Learned from made-up texts in which two invented words mark the toxic ones."""
    chance, rows, labels = random.Random(2), [], []
    for i in range(400):
        words = [chance.choice(PROSE) for _ in range(60)]
        if i % 4 == 0:
            for _ in range(5):
                words.insert(chance.randrange(60), chance.choice(["Gnarf!", "blorp"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame([*rows, (900, None), (None, "blorp")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (1, None), (900, 1), (901, 0), (None, 1)], "doc_id long, toxic int")
    return toxicity.learn_toxicity(documents, marks)


def test_toxic_passages_stand_where_the_words_are(spark, model):
    calm = " ".join(PROSE)
    insult = "GNARF blorp, gnarf blorp gnarf"
    rows = [("calm", calm), ("toxic", f"é {calm}\n{insult} {calm}"), ("long", f"{calm} " * 5000 + insult)]
    rows += [("null", None), ("empty", ""), ("unknown", "zzz yyy"), ("calm", calm)]
    table = spark.createDataFrame(rows, "id string, text string").selectExpr("*", "0 AS toxicity")
    found = toxicity.score_toxicity(table, model).collect()
    assert len(found) == len(rows)
    score = {r["id"]: r["toxicity"]["score"] for r in found}
    spans = {r["id"]: [r["text"][p["start"] : p["end"]] for p in r["toxicity"]["passages"]] for r in found}
    assert spans == {**dict.fromkeys(score, []), "toxic": [insult], "long": [insult]}
    assert min(score["toxic"], score["long"]) > 0.5 > max(score["calm"], score["unknown"])
    assert score["null"] == score["empty"] <= min(score.values())


def test_segments_of_greatest_weight():
    import numpy as np

    weights = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.best_segments(weights) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    learned = toxicity.learn_toxicity(documents, labels)
    (row,) = toxicity.score_toxicity(documents, learned).collect()
    assert row["toxicity"]["score"] < 0.5 and row["toxicity"]["passages"] == []


def test_distinct_values_come_in_order():
    values = np.array([7, 2**63, 7, 0, 2**63], np.uint64)
    assert text_arrays.distinct(values).tolist() == [0, 7, 2**63]
    assert text_arrays.distinct(values[:0]).tolist() == []
