"""Operators on whole corpora against plain-Python versions, with odd rows."""

from __future__ import annotations

import collections
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import language_id, mixing, ngram_join, packing, passage_dedup, pretokens, queries
from larder.functions.components import connected_components
from larder.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the old mill by the river was sold to a baker who came from the north in spring "


def near_copies():
    """Invented texts: copies, texts with a few words changed, and short ones."""
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)] * 3
    for step in range(1, 30):
        changed = base.copy()
        for place in range(0, 120, 4 * step):
            changed[(place + step) % 120] = f"new{step}"
        texts.append(" ".join(changed))
    short = "a b c d e f g h i j k".split()
    texts += [" ".join(short[:n]) for n in range(12)] + ["A b C d e f g", "b c d e f g h i", "x"]
    return [*texts, None, "", " \n", "x", "😀 é <|endoftext|> é 'll࢏  \n\n x", "long " * 9000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (i * 3, t, None if i % 5 == 0 else "en", f"s{i % 4}" if i % 7 else None, 1, "x")
        for i, t in enumerate(near_copies())
    ]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module", params=["odd", "sample"])
def tables(request, folder, data_dir):
    return folder if request.param == "odd" else f"{data_dir}/sf0.001"


def rows_of(spark, tables):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_near_duplicate_groups_match_all_pairs(spark, tables):
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, row in rows_of(spark, tables).items():
        words = WORD.findall((row["text"] or "").translate(capitals))
        grams = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        sets[doc_id] = grams if words else set()
    root = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    found = queries.near_duplicates(spark, tables).collect()
    assert len(found) == len(sets)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(sets[k]), root[k]) for k in sets
    }


def test_small_sets_are_listed_by_pairs_where_lists_are_long():
    sizes = {n: 10 for n in range(1, 80)}
    assert ngram_join.small_set_limit(sizes, 1000.0, 75) == ngram_join.LARGEST_SMALL_SET
    assert ngram_join.small_set_limit(sizes, 0.0, 75) < 10


def test_counting_shared_ngrams_takes_little_memory():
    sets, size = 500, 400
    tags = np.random.default_rng(0).integers(0, 2**32, (sets, size), np.uint32)
    tags[1] = tags[0]
    slices = pa.table(
        {
            "slice": [3],
            "tags": [tags.tobytes()],
            "nodes": [np.arange(sets).tobytes()],
            "uses": [np.full(sets, size, np.uint32).tobytes()],
        }
    )
    tracemalloc.start()
    found = ngram_join.count_slice(slices)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * tags.size
    having = collections.defaultdict(set)
    for node, row in enumerate(tags.tolist()):
        for tag in row:
            having[tag].add(node)
    shared = {(n, (3 << 32) + t, len(own)) for t, own in having.items() if len(own) > 1 for n in own}
    assert sorted(zip(*(found.column(c).to_pylist() for c in ("node", "tag", "sets")))) == sorted(shared)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r["node"]: r["root"] for r in found} == {
        **{i: 0 for i in range(1, 41)},
        **{i: 100 for i in range(101, 140)},
    }


def test_token_counts_match_the_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(pretokens.default_path())
    found = {r["doc_id"]: r for r in queries.count_tokens(spark, tables).collect()}
    rows = rows_of(spark, tables)
    assert set(found) == set(rows)
    for doc_id, row in rows.items():
        text = row["text"] or ""
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (found[doc_id]["n_bytes"], found[doc_id]["n_tokens"]) == (len(text.encode()), count)
        assert found[doc_id]["over_limit"] == (count > 512)


def test_packed_pieces_give_every_document_back(spark, tables):
    tokenizer = Tokenizer.from_file(pretokens.default_path())
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in queries.pack_sequences(spark, tables).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    rows = rows_of(spark, tables)
    assert set(pieces) == set(rows)
    for doc_id, own in pieces.items():
        ids = tokenizer.encode(rows[doc_id]["text"] or "", add_special_tokens=False).ids + [1]
        at = 0
        for piece in sorted(own, key=lambda p: p["start"]):
            content = np.array(ids[at : at + piece["length"]], "<u4").tobytes()
            assert (piece["start"], piece["ids_crc32"]) == (at, zlib.crc32(content))
            assert piece["doc_tokens"] == len(ids) and piece["length"] > 0
            at += piece["length"]
        assert at == len(ids)
    used = padded = 0
    for own in sequences.values():
        at = 0
        for piece in sorted(own, key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= 2048
        used += at
        padded += at if at & (at - 1) == 0 else 2048
    assert used > 0.9 * padded


def test_cuts_cost_as_little_as_any(spark):
    def cost(cuts, penalty, most):
        total = 0
        for a, b in zip(cuts, cuts[1:]):
            short = b - a in {most >> k for k in range(5)}
            total += (0 if short else most - b + a) + penalty[b] + packing.SEQUENCE_COST
        return total

    chance = np.random.default_rng(3)
    for _ in range(60):
        places = np.append(0, np.cumsum(chance.integers(1, 30, 12))).tolist()
        penalties = [0, *chance.choice([0, 4, 16], 12).tolist()]
        penalty = dict(zip(places, penalties))
        best = {0: 0}
        for b in places[1:]:
            best[b] = min(
                best[a] + cost([a, b], penalty, 64) for a in places if a < b and b - a <= 64
            )
        cuts = packing.choose_cuts(places, penalties, 64)
        assert cost(cuts, penalty, 64) == best[places[-1]]


def test_mix_meets_every_budget(spark, tables):
    rows = rows_of(spark, tables)
    size = {k: len(WORD.findall(r["text"] or "")) for k, r in rows.items()}
    found = queries.mix_by_source(spark, tables).collect()
    assert {r["doc_id"]: r["size"] for r in found} == size
    own, taken, target = collections.Counter(), collections.Counter(), {}
    for row in found:
        source = rows[row["doc_id"]]["source"]
        own[source] += row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    names = sorted(own, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    shares = {target[s] / weights[s] for s in names if target[s] < 3 * own[s] - 1e-6}
    assert max(shares) == pytest.approx(min(shares))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * own[s] for s in names)
    again = mixing.mix_sources(spark.read.parquet(f"{tables}/documents.parquet").repartition(5))
    assert {r["doc_id"]: r["taken"] for r in again.collect()} == {r["doc_id"]: r["taken"] for r in found}


def test_languages_of_held_out_texts(spark, data_dir):
    found = queries.predict_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_short_texts_have_a_language_and_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    short = docs.where("length(text) <= 40 AND text rlike '[A-Za-z]'")
    learned = language_id.learn_dictionaries(docs.where("length(text) > 40"))
    rows = language_id.identify_languages(short, learned).collect()
    assert len(rows) > 50
    assert sum(r["identified"]["language"] == r["lang"] for r in rows) >= 0.9 * len(rows)
    long = docs.where("length(text) > 40").limit(500)
    kept = corpus_pipeline.keep_known_languages(spark, long.union(short), "")
    assert kept.where("length(text) <= 40").count() == len(rows)


def test_texts_without_letters_or_labels_have_no_language(spark):
    rows = [(None, None), ("", "en"), ("12 !", "en"), (PROSE, None), (PROSE, "en")]
    table = spark.createDataFrame(rows, "text string, lang string")
    learned = language_id.learn_dictionaries(table)
    found = language_id.identify_languages(table, learned).collect()
    assert [r["identified"]["language"] for r in found] == ["und", "und", "und", "en", "en"]
    unlabelled = language_id.identify_languages(table, {}).collect()
    assert {r["identified"]["language"] for r in unlabelled} == {"und"}


def test_each_language_is_found_once(spark):
    table = spark.createDataFrame([(PROSE, "en")], "text string, lang string")
    table = table.selectExpr("1L AS doc_id", "text", "lang", "'a' AS source", "9L AS n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_pretokens_are_kept_from_their_second_use_on():
    kept = pretokens.PreTokens(pretokens.default_path(), most_kept=50)
    several = " ".join(f"{a}{b}" for a in "bcdfghjklm" for b in ("ax", "ey", "iz", "oq", "uw", "yp"))
    for text, most in (("the cat sat", 0), ("the cat ran", 2), (several, 50), (several, 50), ("the cat", 50)):
        expected = kept.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(kept.ids(text), "<u4").tolist() == expected
        assert len(kept) <= most


def test_shared_passages_are_cut_from_all_but_the_first(spark):
    passage = " ".join(f"Sentence {i} tells of things number {i} and more." for i in range(8))
    own = [" ".join(f"{name} words of text {i} here." for i in range(9)) for name in ("One", "Two", "Six")]
    notice = "Released under the made-up licence."
    rows = [
        (1, f"{own[0]} so {passage} then {notice}"),
        (2, f"é {own[1]}\n{notice}\nand {passage.upper()} then"),
        (3, f"{own[2]}\n{notice}"),
        (4, None),
        (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    passages = passage_dedup.repeated_passages(table)
    (found,) = passages.collect()
    assert (found["doc_id"], found["kept_doc_id"]) == (2, 1)
    cut = rows[1][1][found["start"] : found["end"]]
    assert cut.startswith("SENTENCE") and len(cut) > 0.8 * len(passage)
    left = {r["doc_id"]: r["text"] for r in passage_dedup.remove_passages(table, passages).collect()}
    assert left == {**dict(rows), 2: rows[1][1].replace(cut, "")}


def test_stretches_are_dealt_out_by_document_once(spark):
    table = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    plan = passage_dedup.repeated_passages(table)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(doc_id#", plan)) == 1


def test_passages_must_have_stood_together(spark):
    told = [f"Sentence {i} tells of quite other things than number {i + 50} does." for i in range(12)]
    inner = " ".join(f"part{i}" for i in range(50))
    rows = [
        (1, " ".join(told[::2])),
        (2, " ".join(told[1::2])),
        (3, " ".join(told)),
        (4, f"one long line that goes on {inner} and ends like this"),
        (5, f"a different start of many more words {inner} with another end"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    (found,) = passage_dedup.repeated_passages(table).collect()
    assert (found["doc_id"], found["kept_doc_id"]) == (5, 4)
    assert found["n_words"] >= 30 and rows[4][1][found["start"] : found["end"]] in inner


def test_removed_passages_still_stand_in_another_text(spark):
    p, q, r, own = ([f"{name}{i}" for i in range(40)] for name in ("p", "q", "r", "own"))
    rows = [(1, p + q, 0), (2, p + q + r, 0), (3, own + q + r, 0), (3, own + q + r, 0), (None, p, 0)]
    table = spark.createDataFrame([(i, " ".join(w), c) for i, w, c in rows], "doc_id long, text string, cut_id int")
    passages = passage_dedup.repeated_passages(table)
    left = passage_dedup.remove_passages(table, passages)
    assert left.columns == table.columns and left.count() == len(rows)
    texts = " | ".join(r["text"] for r in left.where("doc_id IS NOT NULL").collect())
    removed = [
        dict((i, " ".join(w)) for i, w, _ in rows)[f["doc_id"]][f["start"] : f["end"]].split()
        for f in passages.collect()
    ]
    assert {len(words) > 20 for words in removed} == {True}
    for words in (p + q, q + r):
        for i in range(0, 80 - 25):
            assert " ".join(words[i : i + 25]) in texts


def test_pipeline_keeps_one_copy_and_packs_what_is_left(spark, data_dir):
    docs, kept = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept[0] > kept[1] == kept[2] >= kept[3]
    assert docs.where("text rlike '@mail'").count() == 0
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept[3]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other = "seven ships left the harbour at dawn and none of them was seen again"
    third = "no bird sang in the wood that winter because the snow lay so deep"
    rows = [(5, PROSE), (5, PROSE), (9, PROSE), (9, other), (None, third), (None, third)]
    docs = spark.createDataFrame(
        [(i, text, "en", "one", 1) for i, text in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(5, PROSE), (9, other), (None, third)}
    assert len(kept) == 3


def test_mixing_keeps_rows_that_share_an_id_or_have_none(spark):
    rows = [(i, f"{PROSE}{n}", "en", "one", 1) for n, i in enumerate([1, 1, 1, 2, None, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(map(repr, mixed)) == sorted(map(repr, docs.collect()))
