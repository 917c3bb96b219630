"""Operators on single texts, against other implementations and hand-made cases."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiplens.llm import bpe, chat_format, fingerprints, language_id, packing, quality_rules, token_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the test: odd white space, special tokens, runs of one letter, no text at all.
ODD_TEXTS = [None, "", " \n\t ", "a", "It's  the end,\r\nthe END!!", "<|endoftext|>x <|startoftext|>", "haha" * 300, "Éa ΣΑΣ ß 東京 12 3.5", "\x1cA\x1dB", "one\n\none\none"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(3, "a")], "doc_id long, text string")


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_the_tokenizers_library(texts, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rows = bpe.decode_ids(bpe.encode_texts(texts, path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_section_tokens_add_up_and_follow_the_rule(spark, texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    encoder = token_counts.encoder_of(token_counts.read_ranks(path))
    lines = token_counts.count_section_tokens(texts.dropDuplicates(), path).collect()
    total = Counter()
    for row in lines:
        total[row.doc_id] += row.n_tokens
    lengths = {r.doc_id: r.n_tokens for r in token_counts.token_lengths(texts, path).collect()}
    assert dict(total) == lengths == {i: len(encoder.encode_ordinary(t or "")) for i, t in enumerate(ODD_TEXTS)}
    # " world" starts in the first section, with most of it in the second; the third leaves "!" outside.
    cut = spark.createDataFrame([(1, "hello world!", [(0, 6), (6, 11)])], "doc_id long, text string, spans array<struct<start:int,end:int>>")
    first = token_counts.count_section_tokens(cut, path, "spans", rule="first").collect()
    most = token_counts.count_section_tokens(cut, path, "spans", rule="most").collect()
    assert [(r.section, r.n_tokens, r.n_crossing) for r in first] == [(0, 2, 1), (1, 0, 0), (None, 1, 0)]
    assert [(r.section, r.n_tokens, r.n_crossing) for r in most] == [(0, 1, 0), (1, 1, 1), (None, 1, 0)]
    with pytest.raises(ValueError):
        token_counts.count_section_tokens(cut, path, rule="last")


def _measures(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_host_verdicts(spark):
    good = "every word of this line stands alone so nothing repeats here at all"
    again = "spam and eggs and ham " * 6
    rows = [(i, t, None, 7) for i, t in enumerate([*ODD_TEXTS, again, again + "\n" + again])]
    rows += [(100 + i, f"{good} {i}", "good.example", 7) for i in range(40)]
    rows += [(200 + i, "buy", "junk.example", 7) for i in range(40)] + [(300, good, "junk.example", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, source, _ in rows:
        row, expected = found[doc_id], _measures(text)
        assert tuple(row[name] for name in quality_rules.MEASURES) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert row.kept == (not row.base_failed and source != "junk.example")
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_symbols_and_repeated_lines_reject_texts_and_hosts(spark):
    good = "every word of this line stands alone so nothing repeats here at all"
    # Corrupted text, a link bar and a page of buttons, all made up for the test.
    garbled = " ".join(f"word{i}$$$" for i in range(12))
    links = " | ".join(f"link{i}" for i in range(12))
    buttons = "\n".join(f"name{i} size{i} price{i}" if i % 3 == 0 else "more" for i in range(12))
    texts = {garbled: False, links: False, buttons: False, f"{good} for $5": True, f"title\n{good}\ntitle": True}
    rows = [(i, text, None) for i, text in enumerate(texts)]
    rows += [(100 + i, good, "good.example") for i in range(40)]
    rows += [(200 + i, garbled, "junk.example") for i in range(40)] + [(300, good, "junk.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [found[i].kept for i in range(len(texts))] == list(texts.values())
    assert found[100].kept and not found[200].kept and not found[300].kept


def test_fingerprints_follow_edits(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("etaoinshrdlu"), 6)) for _ in range(400)]
    base, other = " ".join(words[:200]), " ".join(words[200:])
    rows = [(base, base), (base, base[: len(base) * 3 // 4] + other[: len(base) // 4]), (base, other), (None, ""), ("é", "é")]
    marked = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "x", "b": "y"})
    same, edited, unlike, empty, short = [r[0] for r in marked.select(fingerprints.likeness("x", "y")).collect()]
    assert same == empty == short == 1.0 and 1 > edited > unlike > 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "tz"], "cc": ["é", "eau", "oi", "que"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !?", "bb"), (902, rows[0][1], None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 120 or doc_id > 899"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert len(found) == 183 and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i >= 120]) > 0.95
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (900, 901)] == [("und", 0.0, False)] * 2
    assert language_id.train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_texts_in_an_unlabelled_language_are_not_accepted(spark):
    rng = np.random.default_rng(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "tz"], "cc": ["é", "eau", "oi", "que"], None: ["wy", "dd", "schlo", "gwr"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb", "cc", None] * 60)]
    # Two labelled texts say next to nothing about their language.
    docs = spark.createDataFrame([*rows, *[(900 + i, "x", "aa") for i in range(2)]], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 160 or doc_id > 899"))
    found = {r.doc_id: r.accepted for r in language_id.identify_languages(docs, model).collect()}
    assert all(found[i] == (lang is not None) for i, _, lang in rows if i >= 160)


def test_bucket_widths_waste_the_least():
    lengths, counts = np.array([1, 4, 5, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def waste(widths):
        return sum(n * (min(w for w in widths if w >= length) - length) for length, n in zip(lengths, counts))

    best = min(waste([a, b, 30]) for a in lengths for b in lengths)
    found = packing.bucket_widths(lengths, counts, 3)
    assert len(found) == 3 and waste(found) == best
    assert packing.bucket_widths(lengths, counts, 9).tolist() == lengths.tolist()


def test_sequences_fill_batches_within_the_budget(spark):
    rows = [(i, n) for i, n in enumerate([0, None, 1, 5, 5, 5, 12, 23, 7, 7])]
    placed = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, n_tokens long"), max_length=10, buckets=2, batch_tokens=20).collect()
    assert Counter({i: n or 0 for i, n in rows}) == sum((Counter({r.doc_id: r.n_tokens}) for r in placed), Counter())
    assert {r.doc_id for r in placed} == {i for i, _ in rows} and all(r.n_tokens <= r.width <= 10 for r in placed)
    places = Counter((r.width, r.batch) for r in placed)
    assert all(width * n <= 20 for (width, _), n in places.items() if width)
    assert len({(r.width, r.batch, r.place) for r in placed}) == len(placed)
    with pytest.raises(ValueError):
        packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, n_tokens long"), max_length=10, batch_tokens=9)


def test_transcripts_become_turns_whatever_the_blocks(spark):
    # Chat turns made up for the test.
    turns = [("system", "Be brief."), ("user", "How far is it?"), ("assistant", "About nine miles.\nShall I book?"), ("user", "Yes please?"), ("assistant", "Booked.\nDone.")]
    names = {"system": "System: ", "user": "Human: ", "assistant": "AI: "}
    rows = []
    for conv in range(30):
        line = 0
        for role, text in turns:
            for at, part in enumerate((names[role] + text).split("\n")):
                rows.append((conv, line, part, role, at == 0))
                line += 1
    lines = spark.createDataFrame([*rows, (None, 1, "lost", None, True), (99, 0, None, None, True)], "conv_id long, line long, text string, role string, first boolean")
    model = chat_format.train_role_model(lines)
    whole = chat_format.format_transcripts(lines, model).collect()
    assert [(r.role, r.text) for r in sorted(whole, key=lambda r: r.first_line) if r.conv_id == 7] == turns
    assert next(r.rendered for r in whole if r.role == "system" and r.conv_id == 7) == "<|im_start|>system\nBe brief.<|im_end|>"
    in_blocks = chat_format.format_transcripts(lines, model, block_lines=2).collect()
    assert sorted(map(str, in_blocks)) == sorted(map(str, whole))
    assert chat_format.format_transcripts(lines.limit(0), model).count() == 0


def test_turns_without_a_speaker_are_recovered(spark):
    # Chat turns made up for the test: people ask briefly and are answered at length.
    rng = np.random.default_rng(4)
    names = {"user": "User: ", "assistant": "Assistant: "}
    openers = {"user": ["Can", "How", "Please", "What"], "assistant": ["Certainly,", "Here", "You", "The"]}
    rows, unmarked, starts = [], {}, set()
    for conv in range(300):
        line = 0
        for turn in range(8):
            role = ("user", "assistant")[turn % 2]
            for at in range(int(rng.integers(1, 3) if role == "user" else rng.integers(2, 6))):
                opener = rng.choice(openers[role]) if at == 0 else rng.choice(["Also", "Then", "And"])
                text = f"{opener} " + "word " * int(rng.integers(3, 12) if role == "user" else rng.integers(10, 40))
                if at == 0:
                    starts.add((conv, line))
                    if rng.random() < 0.15 and turn:
                        unmarked[conv, line] = role
                    else:
                        text = names[role] + text
                rows.append((conv, line, text, role, at == 0))
                line += 1
    lines = spark.createDataFrame(rows, "conv_id long, line long, text string, role string, first boolean")
    model = chat_format.train_role_model(lines.where("conv_id < 100"))
    found = {(r.conv_id, r.first_line): r.role for r in chat_format.format_transcripts(lines.where("conv_id >= 100"), model).collect()}
    wanted = {at: role for at, role in unmarked.items() if at[0] >= 100}
    assert sum(found.get(at) == role for at, role in wanted.items()) > 0.9 * len(wanted) > 100
    assert len(found.keys() - starts) < 0.05 * len(wanted)


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = ["This.", "Maybe", "a", "b", "ab", "", None, "This."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs, {"text": "fingerprint"}).collect()}
    assert found[0] == found[7] and found[5] == found[6] and len(set(found.values())) == 6
