"""Trigram queries leave out no match, and rules find their formats. All credentials are made up."""

import re

import pyarrow as pa
import pytest

from shiplens.llm import secret_scan
from shiplens.llm.secret_scan import Rule


def _texts(query):
    return [{frozenset(t.to_bytes(3).decode() for t in one) for one in clause} for clause in query]


@pytest.mark.parametrize(
    "pattern, clauses",
    [
        ("abcd", [{frozenset(["abc", "bcd"])}]),
        ("AbC[0-9]+xyz", [{frozenset(["abc"])}, {frozenset(["xyz"])}]),
        ("(cat|dog)s?", [{frozenset(["cat"]), frozenset(["dog"])}]),
        ("(abc.*|x+yyy)z", [{frozenset(["abc"]), frozenset(["yyy"])}]),
        ("(?:abc)*", []),
        ("ab.cd", []),
        ("a{3}.", [{frozenset(["aaa"])}]),
        ("(?:key){2,}=", [{frozenset(["key"])}]),
    ],
)
def test_what_a_pattern_must_have(pattern, clauses):
    assert _texts(secret_scan.trigram_query(Rule("test", pattern))) == clauses


def test_candidates_hold_every_match(spark):
    texts = ["no", None, "", "MY_API_KEY: 'abcdefghijkl'", "apikey=abcdefghijklmnop", "api", "key", "pass", "word", "passwd : 0123456789ab"] * 3
    rules = secret_scan.RULES + (Rule("ends", "(?:ab|cd)?pass$"), Rule("any", "[a-z]{9,}"))
    column = pa.array(texts)
    for rule in rules:
        query = secret_scan.trigram_query(rule)
        wanted = secret_scan.np.ones(1 << 24, dtype=bool)
        rows = secret_scan.candidates(query, secret_scan.postings(column, wanted), len(texts)).tolist()
        assert {i for i, text in enumerate(texts) if re.search(rule.pattern, text or "", rule.flags)} <= set(rows)
        assert query or rows == list(range(len(texts)))


def test_documented_formats(spark):
    found = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "code_host_token": "ghp_" + "a1B2" * 9,
        "chat_token": "xoxb-1234567890-abc",
        "cloud_key": "AIza" + "x" * 35,
        "payment_key": "sk_live_" + "Z9" * 8,
        "web_token": "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln",
        "url_password": "://someone:hunter2@",
    }
    rows = [(i, f"é {text} .", "x") for i, text in enumerate(found.values())] + [(90, "plain words", None), (90, None, None), (None, "ghp_short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SPANS string")
    got = secret_scan.find_secrets(docs).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "spans"}
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert spans == {i: [(kind, 2, 2 + len(text))] for i, (kind, text) in enumerate(found.items())} | {90: [], None: []}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
