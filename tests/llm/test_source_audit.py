"""The source audit against SQL, and its skyband against brute force."""

import random

import duckdb
import numpy as np
import pytest

from twinstore.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def _expected(table):
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(f"select lang, source, part, item, value, rank from ({source_audit.SOURCE_DIVERGENCE_SQL})").fetchall())


def _found(docs):
    return sorted(map(tuple, source_audit.source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()))


@pytest.mark.parametrize("top, block", [(50, 256), (3, 2)])
def test_audit_equals_sql(spark, monkeypatch, top, block):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", block)
    r = random.Random(top)
    words = ["The", "the", "naïve", "漢字", "ÀB", "a1b", "don't"] + [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(120)]
    rows = []
    for i in range(400):
        source = r.choice(["a", "b", "B", "é", None])
        text = " ".join(r.choice(words[: 40 + 20 * (source == "b")] if r.random() < 0.7 else words) for _ in range(r.randint(0, 40)))
        rows.append((i, r.choice([text, text, text, None]), r.choice(["en", "en", None]), source, "x", "y"))
    rows += [(1000, "", "en", "no terms", "", ""), (1001, "rare words only", "de", "a", "", ""), (1002, None, "de", "b", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if top == 50:
        assert _found(docs) == _expected(docs.toArrow())
    else:
        assert [x for x in _found(docs) if x[2] == "pair"] == [x for x in _expected(docs.toArrow()) if x[2] == "pair"]


def test_audit_of_no_documents(spark):
    assert _found(spark.createDataFrame([], SCHEMA)) == []


def test_skyband_equals_brute_force(monkeypatch):
    monkeypatch.setattr(source_audit, "CHUNK", 16)
    r = np.random.default_rng(5)
    for n in (0, 1, 40, 300):
        count, rest, order = r.integers(1, 9, n), r.integers(1, 12, n), r.permutation(n)
        beaten = (count >= count[:, None]) & (rest <= rest[:, None]) & (order < order[:, None])
        assert sorted(source_audit.skyband(count, rest, order, 4)) == np.flatnonzero(beaten.sum(1) < 4).tolist()
