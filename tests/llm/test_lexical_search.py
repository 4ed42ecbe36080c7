"""Ranked search against SQL and against scoring every document, on made-up documents."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from closepass.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_hits_equal_sql(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    want = sorted(con.execute(lexical_search.BENCHMARK_HITS_SQL).fetchall())
    assert sorted(map(tuple, lexical_search.benchmark_hits(spark, tables).collect())) == want != []


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(low)


def brute_force(docs, query, hits):
    counted = {i: Counter(words_of(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counted.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    scores = []
    for i, counts in counted.items():
        score = 0
        for term in words_of(query):
            if counts[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(c[term] > 0 for c in counted.values()) + 1)))
                norm = 25 + 75 * sizes[i] * n // total
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * norm))
        if score > 0:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:hits]]


@pytest.fixture(scope="module")
def made_up():
    """Made-up documents: copies that tie, a very long one, others without words, accents and upper case."""
    rng = random.Random(2)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", "...", "ÉCOLE École école", "W1;w1_W1", " ".join(vocabulary * 3)]
    return list(enumerate(texts))


def test_hits_equal_brute_force(spark, made_up, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 5)  # several blocks of queries
    asked = [made_up[0][1], "École w1", "w1 w1 w2 unheard", "", None, made_up[7][1] + " " + made_up[9][1], "unheard"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in made_up], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(i, q, "x") for i, q in enumerate(asked)] * 2, "item int, text string, rank string")
    rows = lexical_search.search(docs, queries, 7).orderBy("item", "rank").collect()
    for i, query in enumerate(asked):
        own = [r for r in rows if r.item == i]
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [(r.doc_id, r.score) for r in own] == brute_force(made_up, query or "", 7)
    assert lexical_search.search(docs.limit(0), queries).count() == lexical_search.search(docs, queries.limit(0)).count() == 0


def test_bounds_spare_most_documents(made_up):
    """A query for one document's rare words scores few others exactly."""
    vocabulary = np.sort(np.random.default_rng(1).integers(-(2**62), 2**62, 2000))
    terms = np.concatenate([np.sort(np.random.default_rng(i).choice(vocabulary, 20, replace=False)) for i in range(1000)])
    asked = np.searchsorted(vocabulary, terms[:20])
    best = lexical_search.BestDocuments(
        lexical_search.Queries(np.array([1]), vocabulary, [asked], [np.full(20, 5000)], 1000, 20000), 1
    )
    best.see(np.arange(1000), np.full(1000, 20), terms, np.ones(20000, np.int32), np.arange(0, 20001, 20))
    assert best.doc[0].tolist() == [0] and best.scored < 100
