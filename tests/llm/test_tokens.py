"""Encoders against the public libraries that define their results."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brickyard.llm import byte_bpe, token_counts, token_files
from brickyard.llm.texts import tokenizer_file

from .conftest import odd_texts


def random_texts(n: int) -> list[str]:
    rng = random.Random(8)
    letters = "aàbß \n\t€日本語х0１2'`~▁aaatthhe  \x00<s>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(n)]
    return texts + ["x" * 3_000, " " * 3_000, "".join(rng.choice("etaoinshr") for _ in range(900))]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_transducer_encodes_like_merging_by_rank(ranks):
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(ranks)
    for text in [t or "" for t in odd_texts()] + random_texts(2_000):
        assert bpe.encode(text) == library.encode_ordinary(text)


def test_tokens_are_put_out_while_reading(ranks):
    transducer = byte_bpe.Transducer(ranks)
    for piece in (b"etaoinshrdlu" * 60, b"ab" * 400, b"." * 700):
        state, ids, waiting = transducer.start, [], 0
        for byte in piece:
            state, settled = transducer._move(state, byte)
            ids += settled
            waiting = max(waiting, len(state.open[-1][2]))
        assert [*ids, *state.open[-1][2]] == transducer.encode(piece) and waiting < 40


def test_tokens_stay_apart_like_replayed_merges(ranks):
    transducer, rng = byte_bpe.Transducer(ranks), random.Random(3)
    tokens = [t for t in rng.sample(sorted(ranks), 1_500) if transducer.merge(t) == [t]]
    pairs = [(a, a) for a in tokens] + [(a, rng.choice(tokens)) for a in tokens for _ in range(5)]
    for a, b in pairs:
        assert transducer.stay_apart(a, b) == (transducer.merge(a + b) == [a, b])


def test_full_memories_change_no_ids(ranks, monkeypatch):
    texts = ["the theory of the others", "naïve coöperation, 12345 times", "the theory again, कखग", ""]
    expected = [byte_bpe.ByteBpe(ranks).encode(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 5)
    monkeypatch.setattr(byte_bpe, "MAX_WORDS", 3)
    bpe = byte_bpe.ByteBpe(ranks)
    assert [bpe.encode(t) for t in texts * 2] == expected * 2
    assert len(bpe.transducer.states) == 5 and len(bpe.known) <= 3


def test_remembered_states_stay_small(ranks):
    transducer, letters = byte_bpe.Transducer(ranks), random.Random(1)
    tracemalloc.start()
    for _ in range(2000):  # made-up words
        transducer.encode(bytes(letters.choices(b"etaoinshrdlu", k=12)))
    taken, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert taken / len(transducer.states) * byte_bpe.MAX_STATES < 100e6


def test_decoding_in_a_stream_holds_back_unfinished_characters(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    text = "日本語 naïve 🙂 end"
    parts = list(bpe.decode_stream([ranks[bytes([b])] for b in text.encode()]))
    assert "".join(parts) == text and "�" not in parts
    assert "".join(bpe.decode_stream([ranks["é".encode()[:1]]])) == "�"


def test_encoded_table(spark, odd_docs):
    encoded = byte_bpe.encode_texts(odd_docs, ["doc_id"], tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(encoded) == odd_docs.count()
    assert {r.doc_id for r in encoded if not r.ids} == {0, 1}


def test_piece_counts_match_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    texts = odd_texts() + random_texts(2_000)
    library = SentencePieceProcessor(model_file=path)
    expected = [len(library.encode(t or "")) for t in texts]
    assert token_counts.PieceCounter(path).count(texts) == expected


def test_word_encoder_matches_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    special = ["a<|endoftext|>b", "A<|EndOfText|>.", "it's***", "é***", "İ. ²! x_! 're", "<|endoftext|>,", "a\x0bb\x1cc\x85d"]
    texts = odd_texts() + random_texts(2_000) + special
    encoder, library = token_files.WordEncoder(path), Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(ids, encoder.dtype).tolist() == expected


def test_token_files_round_trip(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 4_000)  # several files
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_files.write_token_files(odd_docs, str(tmp_path), path)
    assert manifest.count() > 1
    rows = token_files.read_token_files(manifest, str(tmp_path)).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected[doc_id] = len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
    assert [r.id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i))
    assert all((r.n_tokens, r.ids_crc32) == expected[r.id] for r in rows)
    assert [r.start for r in rows] == (np.cumsum([0] + [r.n_tokens for r in rows])[:-1]).tolist()


def test_no_documents(spark, odd_docs, tmp_path):
    none = odd_docs.limit(0)
    manifest = token_files.write_token_files(none, str(tmp_path), tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(manifest, str(tmp_path)).count() == 0
    assert token_counts.count_tokens(none, ["doc_id"], tokenizer_file("piece_bpe_32k.model")).count() == 0
