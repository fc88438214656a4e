"""Operators on single texts against plain-Python versions, with odd rows."""

from __future__ import annotations

import collections
import hashlib
import re

import pytest

from larder.llm import license_scan, personal_data, queries, spot_signatures

# Invented texts; the addresses, numbers and keys in them are made up for the tests.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Released under the MIT License. under the mit-license, UNDER THE MIT LICENSE",
    "É é under the mit license é Apache License, Version 2.0 and CC BY-NC 4.0 😀 cc by nc",
    "😀 write to jo.do+x@mail-1.example.com, a@b and x@y.z@w.v or 10.0.0.1, 300.1.1.1, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111111111111112 or 378282246310005; +1 (415) 555-2671 or +12 3",
    "a b c d e f g h i a b c d e f g h i\na b\na b\n a b\n#*$%&|<> | >",
    "again " * 40,
    "password=3f9a8b7c6d5e4f3a2b and token = \"0641917ea4e9feb9cda83477b57ac2654884f485\" " + "word " * 30,
    "x" * 30_000 + "@" + "9" * 20_000,
    "the cat sat on the mat and the dog ran to the old red house by the sea",
    "the cat sat on the mat and the dog ran to the old red house by the sea",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with odd texts, null columns and an extra column."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [
        (i, t, None if i % 5 == 0 else "en" if i % 2 else "de", f"s{i % 3}" if i % 4 else None, 1, "x")
        for i, t in enumerate(TEXTS)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, Result string"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module", params=["odd", "sample"])
def tables(request, folder, data_dir):
    return folder if request.param == "odd" else f"{data_dir}/sf0.001"


def texts_of(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_licenses_match_a_word_scan(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = texts_of(spark, tables)
    found = queries.detect_licenses(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        words = word.findall(texts[row["doc_id"]].translate(capitals))
        places = [
            (i, label)
            for label, notice in license_scan.NOTICES.items()
            for i in range(len(words))
            if words[i : i + len(notice.split())] == notice.split()
        ]
        assert row["n_words"] == len(words)
        assert row["n_base"] == len(places)
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}


def test_longer_license_mentions_hide_those_inside(spark):
    text = "It is licensed under the GNU General Public License, version 3. See the BSD 3-clause license."
    table = spark.createDataFrame([(text, "old")], "text string, licenses string")
    found = license_scan.scan_licenses(table).first()["licenses"]["detections"]
    assert [d["label"] for d in found] == ["gpl-3", "bsd-3-clause"]
    assert (found[0]["start"], found[0]["end"]) == (2, 11)


def test_names_are_found_without_the_word_licence(spark):
    texts = {
        "Released under GPL v2": "gpl-2",
        "available under Apache 2.0": "apache-2",
        "subject to the terms of the MPL 2": "mpl-2",
        "published under CC0 1.0": "cc0-1",
    }
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    found = license_scan.scan_licenses(table).collect()
    assert {r["text"]: r["licenses"]["detections"][0]["label"] for r in found} == texts


def exact_spans(text):
    """The four formats by their plain patterns."""

    def luhn(digits):
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
        return total % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern, valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_exact_personal_data_matches_the_plain_patterns(spark, tables):
    texts = {k: t for k, t in texts_of(spark, tables).items() if len(t) < 25_000}
    found = {r["doc_id"]: r for r in queries.find_personal_spans(spark, tables).collect()}
    for doc_id, text in texts.items():
        row, spans = found[doc_id], exact_spans(text)
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:200]
        counts = collections.Counter(s.split(":")[0] for s in spans)
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [counts[k] for k in personal_data.KINDS]
        assert set(spans) <= set(row["spans"].split(","))


def test_trained_model_finds_credentials_and_masks_them(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = personal_data.train_span_model(documents)
    # The key below is invented.
    text = "😀 mail a@b.co or use password=99aa88bb77cc66dd55 and the quick brown fox"
    table = spark.createDataFrame([(1, text), (2, None), (3, "plain")], "doc_id int, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(table, model).collect()}
    assert masked == {
        1: "😀 mail <email> or use password=<secret> and the quick brown fox",
        2: None,
        3: "plain",
    }


def test_long_texts_full_of_numbers(spark):
    # Made-up contacts. Each stands after an accent and a sign outside the basic plane.
    model = personal_data.SpanModel(((1.0, 1.0),), 0.5)
    line = "é 😀 1.2.3.4 12.3 a@b.com +49 30 1234567 tel 030/1234568\n"
    table = spark.createDataFrame([(line * 3000,), (line,), ("",), (None,)], "text string")
    long, short, *none = personal_data.find_personal_data(table, model).collect()
    places = [(line.index(v), line.index(v) + len(v), k) for v, k in (
        ("1.2.3.4", "ip"), ("a@b.com", "email"), ("+49 30 1234567", "phone"), ("030/1234568", "number")
    )]
    assert [(s["start"], s["end"], s["kind"]) for s in short["personal"]["all"]] == places
    assert [(s["start"], s["end"], s["kind"]) for s in long["personal"]["all"]] == [
        (start + i * len(line), end + i * len(line), kind) for i in range(3000) for start, end, kind in places
    ]
    assert all(row["personal"]["all"] == [] for row in none)


def test_nothing_is_proposed_without_a_model(spark):
    table = spark.createDataFrame([(1, "plain")], "doc_id int, text string")
    assert personal_data.train_span_model(table) is None
    assert personal_data.train_span_model(table.limit(0)) is None


def test_trees_and_threshold_learn_from_all_spans(spark, monkeypatch):
    learned, fit = [], personal_data.GBTClassifier.fit

    def counting_fit(trees, vectors):
        learned.append(vectors.agg({"spans": "sum"}).first()[0])
        return fit(trees, vectors)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counting_fit)
    # Addresses and numbers made up for the test.
    table = spark.range(60).selectExpr("concat('user', id, '@example.org and ', 1000000 + id) AS text")
    model = personal_data.train_span_model(table)
    assert max(learned) == 120
    # Each half is scored by the trees of the other.
    assert sum(learned) == 240
    (found,) = personal_data.find_personal_data(table.limit(1), model).collect()
    assert [s["kind"] for s in found["personal"]["all"]] == ["email"]


def test_every_proposed_span_counts_in_training(spark):
    # Addresses made up for the test.
    text = ", ".join(f"user{i}@example.org" for i in range(500))
    table = spark.range(50).selectExpr("id AS doc_id", f"concat('{text}, u', id, '@example.org') AS text")
    counted = personal_data._counted_spans(table, "text")
    assert counted.agg({"spans": "sum"}).first()[0] == 50 * 501
    assert counted.count() < 50


def test_fingerprints_of_edited_texts(spark, tables):
    texts = texts_of(spark, tables)
    ids = sorted(texts)
    found = {r["doc_id"]: r for r in queries.compare_fingerprints(spark, tables).collect()}
    assert sorted(found) == ids
    for i, doc_id in enumerate(ids):
        text, following = texts[doc_id], texts[ids[(i + 1) % len(ids)]]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["edited_fingerprint"] == spot_signatures.pack(spot_signatures.spot_hashes(edited))
        own, other = map(spot_signatures.spot_hashes, (text, following))
        assert row["near_next"] == spot_signatures.likeness(own, other)
        assert text != following or row["near_next"] == 1


def test_matching_fingerprints_match_all_pairs(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    prints = spot_signatures.fingerprint(documents).cache()
    sets = {r["fingerprint"]: spot_signatures.unpack(r["fingerprint"]) for r in prints.collect()}
    sets.pop("", None)
    names = sorted(sets, key=lambda name: len(sets[name]))
    expected = set()
    for i, left in enumerate(names):
        for right in names[i + 1 :]:
            if len(sets[left]) < 0.75 * len(sets[right]):
                break
            if spot_signatures.likeness(sets[left], sets[right]) >= 0.75:
                expected.add(frozenset((left, right)))
    found = spot_signatures.matching_fingerprints(prints).collect()
    assert {frozenset((r["left_fingerprint"], r["right_fingerprint"])) for r in found} == expected
    assert len(found) == len(expected) > 0
