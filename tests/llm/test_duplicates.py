"""Near-duplicate groups, repeated bytes and benchmark text against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from brickyard.llm import decontaminate, personal_data, quality_rules, repeated_bytes, simhash

from .conftest import odd_texts, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_any_four_positions_hold_a_triple():
    triples = simhash.position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def check_groups(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    marks = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in marks}
    for _ in marks:  # the smallest id spreads along links
        for a, b in combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{m:016x}", group[i]) for i, m in marks.items()}
    assert len(rows) == docs.count()


def test_groups_match_all_pairs(odd_docs, monkeypatch):
    docs = odd_docs.filter("doc_id is not null")
    check_groups(docs)
    monkeypatch.setattr(simhash, "LONG_LIST", 1)  # every list counts as long
    check_groups(docs)


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert len(ids) == len(set(ids)) and 9 in ids and 10 not in ids and None in ids
    assert simhash.keep_one_of_each_group(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [repeated_bytes.MANY_SEGMENTS, 1])
def test_repeated_bytes_match_a_count_of_all_windows(odd_docs, monkeypatch, limit):
    monkeypatch.setattr(repeated_bytes, "MANY_SEGMENTS", limit)
    docs = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    windows = Counter(b[p : p + 200] for _, b in docs for p in range(len(b) - 199))
    expected = []
    for doc_id, data in docs:
        gone = bytearray(len(data))
        for p in range(len(data) - 199):
            if windows[data[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        left = bytes(x for x, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), left, len(re.findall(b"\1+", gone))))
    got = repeated_bytes.remove_repeated_bytes(odd_docs, ["doc_id"]).collect()
    assert sorted(map(str, ((r.doc_id, r.n_bytes, bytes(r.left), r.n_spans) for r in got))) == sorted(map(str, expected))


def test_texts_alike_but_for_their_beginnings_keep_these(spark):
    # made up so that a simple 64-bit hash of both texts agrees
    rest = prose(random.Random(9), 60)
    docs = spark.createDataFrame([(i, a + rest) for i, a in enumerate(("A first line now", 'W,fpjque6W.LYQ"P'))], "doc_id int, text string")
    left = repeated_bytes.remove_repeated_bytes(docs, ["doc_id"]).orderBy("doc_id").collect()
    assert [bytes(r.left) for r in left] == [b"A first line now", b'W,fpjque6W.LYQ"P']


def test_clashing_columns_pass_through_the_filters(spark):
    names = ["doc", "row", "kept", "n_words", "items", "hit_words", "fingerprint", "clean_text", "__row", "__text", "n_replaced", "__names"]
    texts = [prose(random.Random(i), 40) for i in range(3)]
    rows = [(i, texts[i], i, *[f"{n} {i}" for n in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *names])
    benchmark = spark.createDataFrame([(1, texts[2])], "item_id int, text string")
    stages = [quality_rules.keep_clean_documents, personal_data.hide_personal_data, simhash.keep_one_of_each_group, lambda d: decontaminate.drop_contaminated(d, benchmark)]
    for stage, stay in zip(stages, (rows, rows, rows, rows[:2])):
        got = stage(docs)
        assert got.columns == docs.columns
        assert {(r.doc_id, r.text, *r[3:]) for r in got.collect()} == {(r[0], r[1], *r[3:]) for r in stay}


def test_an_anchor_of_many_segments_is_not_sorted_in_one_piece():
    anchors, contents = [1] * 5 + [2] * 2, [1, 2, 3, 4, 4, 5, 6]
    columns = {"anchor": anchors, "content": contents, "rest": [0] * 7, "key": range(7), "first": [0] * 7, "size": [9] * 7, "loops": [False] * 7}
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    found = [r for b in repeated_bytes._compare_segments(iter([batch]), limit=3) for r in b.to_pylist()]
    assert {r["key"] for r in found if r["many"]} == {0, 1, 2, 3}
    assert {r["key"] for r in found if r["open"] and not r["many"]} == {5, 6}


def test_benchmark_text_is_found_where_it_stands(spark, odd_docs, monkeypatch):
    texts = odd_texts()
    items = [(1, texts[6]), (2, "two words"), (3, None), (4, ""), (None, texts[17]), (5, texts[6]), (6, "Not in any document")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    results = []
    for limit in (decontaminate.AUTOMATON_WORDS, 20):  # one automaton, then several
        monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", limit)
        found = decontaminate.find_benchmark_text(odd_docs, benchmark, ["doc_id", "text"])
        results.append(sorted(map(str, found.select("doc_id", "n_words", "hit_words", "items").collect())))
    assert results[0] == results[1]
    by_id = {r.doc_id: r for r in found.collect()}
    assert by_id[4]["items"] == ["2"] and by_id[4].hit_words == [0, 1]
    assert by_id[7]["items"] == ["1", "5"] and by_id[7].text[by_id[7].starts[0] : by_id[7].ends[0]] in texts[6]
    assert by_id[17].hit_words and not by_id[17]["items"]
    assert not by_id[0].hit_words and by_id[0].n_words == 0
    kept = {r.doc_id for r in decontaminate.drop_contaminated(odd_docs, benchmark).collect()}
    assert {4, 6, 7, 8, 17}.isdisjoint(kept) and {0, 1, 3, 5} <= kept


def test_a_short_answer_alone_drops_no_document(spark):
    # made-up questions and answers
    items = [(1, "Which town lies on the quiet river?"), (1, "Paris"), (2, "two words")]
    texts = ["We went to Paris.", "Which town lies on the quiet river? Paris", "Just two words.", "Nothing."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 3}
    hits = {r.doc_id: r["items"] for r in decontaminate.find_benchmark_text(docs, benchmark, ["doc_id"]).collect()}
    assert hits == {0: ["1"], 1: ["1"], 2: ["2"], 3: []}


def test_removed_runs_join():
    assert repeated_bytes.without_spans(b"x" * 1_000, [(0, 1), (200, 1), (500, 3)]) == (b"x" * 398, 2)
    assert hashlib.sha256(repeated_bytes.without_spans(b"ab", [])[0]).digest() == hashlib.sha256(b"ab").digest()
