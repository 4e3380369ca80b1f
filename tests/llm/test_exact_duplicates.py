"""Exact duplicates against a grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brickyard.llm.exact_duplicates import exact_duplicate_groups


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("parts", [1, 40])  # one run, and more than one round merges
def test_groups_match_a_plain_grouping(odd_docs, keep, best, parts):
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    docs = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1000)).repartition(parts)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    expected = {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = exact_duplicate_groups(docs, keep=keep).collect()
    assert {tuple(r) for r in got} == expected and len(got) == docs.count()


def test_one_row_of_a_group_stays_even_if_ids_repeat_or_lack(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep, stays in (("smallest", 2), ("largest", 3)):
        got = exact_duplicate_groups(docs, keep=keep).collect()
        assert len(got) == 7 and [r.group_size for r in got].count(3) == 3
        assert sorted(map(str, (r.doc_id for r in got if r.kept))) == ["1", str(stays), "None"]


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, who int, run int, digest string, size int, kept int"
    assert exact_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(1, "x", 7, 7, "d", 7, 7), (2, "x", 8, 8, "e", 8, 8)], schema)
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicate_groups(docs).collect()} == {(1, 1, True), (2, 1, False)}


def test_no_python_runs(odd_docs):
    plan = exact_duplicate_groups(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan
