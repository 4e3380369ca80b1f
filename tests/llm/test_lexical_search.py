"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from brickyard.llm import lexical_search
from brickyard.llm.lexical_search import Posting, best_documents, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, queries, top):
    counts = {i: Counter(words(t)) for i, t in docs if words(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    held = Counter(w for c in counts.values() for w in c)
    for item in {i for i, _ in queries}:
        terms = {w for i, t in queries if i == item for w in words(t)} & held.keys()
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) for w in terms}
        scores = []
        for doc, c in counts.items():
            length = 10 + 90 * c.total() * n // total
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in terms), doc))
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:top], 1))


@pytest.mark.parametrize("entries", [lexical_search.INDEX_ENTRIES, 50])  # one index, then many small ones
def test_results_match_every_score(spark, odd_docs, monkeypatch, entries):
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    queries = [(1, "The River and the stone, and öl!"), (1, "garden"), (2, "day day DAY"), (3, None), (4, "?"), (5, "unseen"), (None, "日本語のテキスト one")]
    table = spark.createDataFrame(queries, "item_id int, text string")
    got = rank_documents(docs.withColumn("score", docs.n_chars).withColumn("id", docs.text), table)
    expected = every_score([(r.doc_id, r.text) for r in docs.collect()], queries, 10)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a rare word"), (1, "a rare word"), (None, "a rare word"), (2, "b"), (3, "c"), (4, "c")], "doc_id int, text string")
    queries = spark.createDataFrame([("q", "rare")], "item_id string, text string")
    assert [(r.rank, r.doc) for r in rank_documents(docs, queries).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []


def test_skipping_loses_no_document():
    rng = random.Random(1)
    for case in range(60):
        n = rng.choice([1, 50, 3_000])
        lists, sums = [], Counter()
        for size in rng.sample([1, 3, 9, 40, 700, 3_000], rng.randint(1, 6)):
            docs = np.array(sorted(rng.sample(range(n), min(n, size))))
            scores = np.array([rng.randint(1, 4) * rng.choice([1, 50]) for _ in docs])  # few values, so sums tie
            lists.append(Posting(docs, scores, int(scores.max())))
            for d, s in zip(docs.tolist(), scores.tolist()):
                sums[d] += s
        docs, scores = best_documents(lists, n, 5)
        expected = sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert list(zip(docs.tolist(), scores.tolist())) == expected, case
