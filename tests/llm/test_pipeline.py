"""The whole pipeline on odd documents: which ones survive, and what becomes of them."""

from __future__ import annotations

import random

import tiktoken

import corpus_pipeline
from brickyard.llm import byte_bpe
from brickyard.llm.texts import tokenizer_file

from .conftest import odd_texts, prose


def test_pipeline_keeps_what_it_should(spark, odd_docs, scratch_dir):
    rng = random.Random(12)
    asked, clean = prose(rng, 20), [prose(rng, 70) for _ in range(3)]
    # made up for the test: a copy, a benchmark passage, a menu line, personal data, and prose in Hindi and Urdu
    more = {
        100: clean[0], 101: clean[0], 102: f"{clean[1]} {asked}", 103: f"Home Login Contact\n{clean[2]}",
        104: f"{prose(rng, 60)} Mail jo@mail.example.org now.", 105: "नदी के किनारे लोग धीरे चलते हैं और " + "शाम को घर लौटते हैं। " * 1,
        106: "دریا کے کنارے لوگ آہستہ چلتے ہیں اور شام کو گھر لوٹتے ہیں۔ پھر سب سو جاتے ہیں۔",
    }
    rows = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in more.items()], odd_docs.schema)
    folder = f"{scratch_dir}/corpus"
    odd_docs.union(rows).selectExpr("*", "1 as kept", "2 as n_words", "3 as items", "4 as n_replaced", "5 as __row").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, asked), (2, "no")], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r["ids"] for r in corpus_pipeline.run(spark, folder).collect()}

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = {i: library.decode(ids) for i, ids in got.items()}
    assert 100 in got and 101 not in got and 102 not in got
    assert text[103] == clean[2] and text[100] == clean[0]
    assert "jo@mail" not in text[104] and text[104].endswith(".org now.")
    assert text[105] == more[105] and text[106] == more[106]
    # empty, tiny and repetitive texts go, as do copies with a larger id; the long text stays whole
    assert {0, 1, 2, 3, 4, 10, 13, 14, 15}.isdisjoint(got) and text[5] == odd_texts()[5]
