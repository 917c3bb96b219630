"""Operators that compare documents with each other, against brute force."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from shiplens.llm import bpe, fingerprints, language_id, near_dedup, quality_rules, sharding, substring_dedup
from shiplens.llm.components import connected_components
from shiplens.llm.token_counts import read_ranks
from tests.llm import expected

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _least_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = [None, "", " \n", "w1", "w1 w2", "W1 w2", "x " * 40]
    for _ in range(40):
        text = draw.choices(words, k=draw.randint(20, 60))
        rows.append(" ".join(text))
        for _ in range(draw.randint(0, 4)):
            near = list(text)
            for _ in range(draw.randint(0, 3)):
                near[draw.randrange(len(near))] = draw.choice(words)
            rows.append("\n".join(near))
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_components_of_any_shape(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(70)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _least_reachable({i for link in links for i in link}, links)


@pytest.mark.parametrize("blocks", [None, (2, 100)])
def test_near_duplicates_equal_all_pairs(spark, corpus, monkeypatch, blocks):
    if blocks:  # the same result when groups are compared in many small blocks
        monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", blocks[0])
        monkeypatch.setattr(near_dedup, "GROUP_BLOCK", blocks[1])
    sets = {}
    for i, text in corpus:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + 3]) for j in range(len(words) - 2)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _least_reachable(sets, links)
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, size=3, percent=80).collect()}
    assert got == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


@pytest.mark.parametrize("common", [1000, 0])
def test_repeated_passages_equal_brute_force(spark, corpus, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON_ROWS", common)  # 0: every anchor counts as common
    width, first = 6, {}
    words = {i: WORDS.findall(text or "") for i, text in corpus}
    for i, found in words.items():
        for at in range(len(found) - width + 1):
            first.setdefault(tuple(found[at : at + width]), i)
    docs = spark.createDataFrame([(i, text, "x") for i, text in corpus] + [(None, "w1", "x")], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, window=width).collect()}
    assert len(got) == len(corpus) + 1 and got[None].text == "w1"
    for i, found in words.items():
        gone = {at + j for at in range(len(found) - width + 1) if first[tuple(found[at : at + width])] < i for j in range(width)}
        assert (got[i].n_words, got[i].n_removed) == (len(found), len(gone))
        assert WORDS.findall(got[i].text or "") == [w for at, w in enumerate(found) if at not in gone]
        assert gone or got[i].text == corpus[i][1]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_windows_match_only_if_their_whole_hashes_do(monkeypatch):
    hashes = {1: 7, 2: 7 + (1 << 40), 3: 7 + (1 << 63), 4: 7}

    def one_window(piece, window):
        doc = piece.column("doc_id").to_numpy()
        return doc, np.zeros(1, np.int64), np.array([hashes[doc[0]]], np.uint64), np.array([5], np.uint64)

    monkeypatch.setattr(substring_dedup, "_hashed_windows", one_window)
    texts = [pa.RecordBatch.from_pydict({"doc_id": [doc_id], "text": ["any"]}) for doc_id in hashes]
    rows = list(substring_dedup._window_rows(texts, 50, np.zeros(0, np.uint64)))
    spans = pa.Table.from_batches(substring_dedup._repeated_spans(rows, 50)).to_pylist()
    assert spans == [{"doc_id": 4, "first": 0, "end": 50}]


def test_shards_are_gapless_and_balanced(spark):
    draw = random.Random(4)
    rows = [(i, "y " * draw.randint(1, 200)) for i in range(3000)] + [(5000 + i, "copied text") for i in range(300)] + [(9000, None), (9001, "")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).collect()
    assert len(placed) == len(rows)
    shards, sizes = defaultdict(list), Counter()
    for row in placed:
        shards[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert len({r.shard for r in placed if 5000 <= r.doc_id < 9000}) == 1
    # A text that takes more than a shard's part is split.
    many = spark.createDataFrame([(i, "same") for i in range(800)], "doc_id long, text string")
    assert len({r.shard for r in sharding.assign_shards(many, shards=4).collect()}) == 4
    assert sharding.assign_shards(many.limit(0)).count() == 0


def test_vectors_go_where_there_is_room():
    items = np.array([[0.5, 0.1], [0.1, 0.5], [0.2, 0.2], [0.2, 0.2]])
    placed = sharding.pack_vectors(items, 2)
    assert placed[0] != placed[1] and placed[2] != placed[3]


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_each_stage_keeps_what_it_should(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)

    def run(name, docs):
        out = corpus_pipeline.materialize(spark, stages[name](spark, docs, data_root), name)
        assert name == "packing" or out.columns == columns
        return out

    # No host of this table comes near the limit, so the rules on texts decide.
    raw = _texts(docs)
    good = run("quality_rules", docs)
    assert _texts(good) == {i: text for i, text in raw.items() if not expected.junk(expected.quality(text))}
    # Nearly all documents are in labelled languages; few texts are too short or odd to tell.
    known = run("language_id", good)
    assert len(_texts(good).items() - _texts(known).items()) <= 0.01 * len(_texts(good))
    unique = run("near_dedup", known)
    texts = _texts(known)
    assert _texts(unique) == {i: texts[i] for i, (_, least) in expected.near_classes(texts, 5, 80).items() if i == least}
    cut = run("substring_dedup", unique)
    kept = {i: words for i, (_, words) in expected.without_repeats(_texts(unique), 50).items()}
    assert {i: WORDS.findall(text) for i, text in _texts(cut).items()} == kept
    tokens = {rank: token for token, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).items()}
    parts = defaultdict(list)
    for r in run("packing", cut).orderBy("doc_id", "part").collect():
        parts[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
    assert {i: b"".join(map(tokens.__getitem__, ids)).decode() for i, ids in parts.items()} == _texts(cut)


def _sent(spark, monkeypatch, rows):
    """Near-duplicate classes of rows, and how many rows the comparisons were sent."""
    sent = []
    real = near_dedup.linked_in_groups

    def counted(members, sizes, group, block, compare):
        def noted(cells):
            cells = near_dedup.materialize(spark, cells, "cells")
            sent.append(cells.count())
            return compare(cells)

        return real(members, sizes, group, block, noted)

    monkeypatch.setattr(near_dedup, "linked_in_groups", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=3, percent=80).collect()}
    monkeypatch.setattr(near_dedup, "linked_in_groups", real)
    return found, sum(sent)


def test_a_large_group_of_near_copies_sends_rows_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 32)
    monkeypatch.setattr(near_dedup, "GROUP_BLOCK", 32 * 100)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    sent = {}
    for m in (300, 1200):
        # All differ from each other in one or two places; a few unrelated texts lie between them.
        rows = []
        for i in range(m):
            text = list(base)
            text[draw.randrange(100)] = f"changed{i}"
            rows.append((i, " ".join(text)))
        rows += [(m + i, " ".join(f"other{i}x{j}" for j in range(50))) for i in range(20)]
        found, sent[m] = _sent(spark, monkeypatch, rows)
        assert found == {i: least for i, (_, least) in expected.near_classes(dict(rows), 3, 80).items()}
        assert set(found.values()) == {0, *range(m, m + 20)}
    assert sent[1200] < 5 * sent[300]


def test_more_shards_than_bundles_used_to_be(spark):
    # Texts of equal size, some 20 for each shard.
    docs = spark.range(100_000).selectExpr("id AS doc_id", "format_string('%08d', id) AS text")
    rows = sharding.assign_shards(docs, shards=4500).groupBy("shard").count().collect()
    assert len(rows) == 4500


def test_columns_named_like_results_do_no_harm(spark):
    text = "one two three four five six seven eight nine ten eleven"
    names = ["doc_id", "text", "lang", "source", "IDS", "Decoded", "N_WORDS", "KEPT", "judged_lines", "Judged_Host_Name", "SCORE", "SPANS", "span_doc_id", "FINGERPRINT"]
    docs = spark.createDataFrame([(i, text, "aa", "host", *[f"own {n}" for n in names[4:]]) for i in range(3)], ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = {
        ("ids", "decoded"): bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary),
        ("n_words", "kept"): quality_rules.judge_documents(docs),
        ("score",): language_id.identify_languages(docs, language_id.train_language_model(docs)),
        ("n_words",): substring_dedup.remove_repeats(docs, window=5),
        ("fingerprint",): fingerprints.add_fingerprints(docs, {"text": "fingerprint"}),
    }
    for replaced, result in results.items():
        rows = result.collect()
        assert len(rows) == 3 and set(replaced) <= set(result.columns)
        for name in names[4:]:
            if name.lower() not in replaced:
                assert all(row[name] == f"own {name}" for row in rows)
