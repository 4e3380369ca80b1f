"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

BPE merges are usually replayed on every word. Here they are compiled into a
transducer that reads a text piece byte by byte. It rests on a property of BPE:
whether a row of tokens is the encoding of its bytes can be told from its
neighbouring pairs alone. So the last token of a prefix's encoding follows from
the last tokens of shorter prefixes, and only those prefixes matter from which
a vocabulary entry can still reach beyond the bytes read so far. That bounded
window is the transducer's state; states and moves are built when a text first
needs them. A token is settled, and put out, as soon as the encodings of all
open prefixes agree on it.

Decoding feeds token bytes to an incremental UTF-8 state machine, which holds
back a character until its last byte has come, whatever the token borders.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import regex
from pyspark.sql import DataFrame, SparkSession

from .texts import map_texts, read_table, tokenizer_file

# The split pattern that belongs to the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s has it; a word with the space before it never shares a piece with its neighbours.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = rf" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
# What a worker remembers. The first ones stay, as common words come early; the rest is worked out anew each time.
# A state takes several times the memory of a word and only serves words not seen before.
MAX_STATES = 50_000
MAX_WORDS = 400_000
DECODED_AT_ONCE = 4_096  # tokens


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# A prefix of the piece from which a token may still begin: how far the bytes
# since then lead into the tree of tokens, the last token of the prefix's
# encoding (-1: none), and the ids of that encoding that are not settled.
_Prefix = tuple[int, int, tuple[int, ...]]
_ROOT = 0


class _State:
    """Moves by next byte, each with the ids that it settles."""

    __slots__ = ("open", "moves")

    def __init__(self, open_prefixes: tuple[_Prefix, ...]):
        self.open = open_prefixes  # the last one is all that was read
        self.moves: dict[int, tuple[_State, tuple[int, ...]]] = {}


class Transducer:
    """Encodes pieces of text into the tokens that merging by rank gives."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}  # from a node's number * 256 + byte to the next node
        self.ends: dict[int, int] = {}  # tokens by the node that their last byte leads to
        for token, rank in ranks.items():
            node = _ROOT
            for byte in token:
                node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
            self.ends[node] = rank
        self.inner = {step >> 8 for step in self.tree}
        self.follow: dict[tuple[int, int], bool] = {}
        self.halves: dict[bytes, list[bytes]] = {}
        self.start = _State(((_ROOT, -1, ()),))
        self.states = {self.start.open: self.start}

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """Merges by rank, replayed one by one; used on single tokens to learn the transducer's rules."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _half(self, token: bytes, side: int) -> bytes:
        """The left (0) or right (1) of the two parts that a token was merged from last."""
        if token not in self.halves:
            self.halves[token] = self.merge(token, down_to=2)
        return self.halves[token][side]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        Goes back through the merges that made them, latest first. The two do
        not stay apart if at some time the parts beside the border had a merge
        of their own that came before the one that took place.
        """
        next_merge = len(self.ranks)
        while self.ranks.get(left + right, len(self.ranks)) >= next_merge:
            made_left = self.ranks[left] if len(left) > 1 else -1
            made_right = self.ranks[right] if len(right) > 1 else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                next_merge, left = made_left, self._half(left, 1)
            else:  # of equal ranks the left pair merges first
                next_merge, right = made_right + 1, self._half(right, 0)
        return False

    def _follows(self, before: int, token: int) -> bool:
        if (before, token) not in self.follow:
            last = self.tokens[token]
            self.follow[before, token] = (
                self.merge(last) == [last] if before < 0 else self.stay_apart(self.tokens[before], last)
            )
        return self.follow[before, token]

    def _move(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        still, read = [], None
        for node, last, pending in state.open:
            node = self.tree.get(node << 8 | byte)
            if node is None:
                continue
            if read is None and node in self.ends and self._follows(last, self.ends[node]):
                read = _ROOT, self.ends[node], (*pending, self.ends[node])
            if node in self.inner:
                still.append((node, last, pending))
        still.append(read)
        settled = still[0][2]
        for _, _, pending in still if settled else ():
            while settled != pending[: len(settled)]:
                settled = settled[:-1]
        if settled:
            still = [(node, last, pending[len(settled) :]) for node, last, pending in still]
        key = tuple(still)
        to = self.states.get(key)
        if to is None:
            to = _State(key)
            if len(self.states) >= MAX_STATES:  # serves this piece only
                return to, settled
            self.states[key] = to
        state.moves[byte] = to, settled
        return to, settled

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        state, ids = self.start, []
        for byte in piece:
            state, settled = state.moves.get(byte) or self._move(state, byte)
            if settled:
                ids += settled
        ids += state.open[-1][2]
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary and split pattern.

    Texts are cut into words first, which is cheaper than the full pattern;
    the pattern then splits each new word, whose ids are remembered. It must
    not join letters, digits or marks over white space.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.words = re.compile(WORD_PATTERN).findall
        self.split = regex.compile(pattern).findall
        self.tokens = self.transducer.tokens
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> list[int]:
        known, encode = self.known, self.transducer.encode
        words = self.words(text or "")
        new = set(words).difference(known)
        for word in new:
            known[word] = tuple([i for piece in self.split(word) for i in encode(piece.encode())])
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        if len(known) > MAX_WORDS:
            for word in new:
                del known[word]
        return ids

    def written_ids(self, ids: Iterable[int]) -> str:
        """The ids as decimal numbers with commas between them."""
        return ",".join(map(self.decimals.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], step: int = 1) -> Iterator[str]:
        """The text of every ``step`` tokens; bytes of an unfinished character wait for the rest."""
        machine, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
        while some := list(islice(ids, step)):
            if text := machine.decode(b"".join(map(self.tokens.__getitem__, some))):
                yield text
        if text := machine.decode(b"", final=True):
            yield text

    def decoded_sha256(self, ids: list[int]) -> str:
        """SHA-256 of the text that ``ids`` decode to."""
        digest = hashlib.sha256()
        for text in self.decode_stream(ids, DECODED_AT_ONCE):
            digest.update(text.encode())
        return digest.hexdigest()


def encode_texts(docs: DataFrame, keep: list[str], ranks_path: str, text: str = "text") -> DataFrame:
    """Each text's token ``ids`` and the SHA-256 of its bytes decoded from them again, ``decoded_sha256``.

    NULL and empty texts have no ids. Repeated rows are encoded alike.
    """

    def start():
        bpe = _loaded(ranks_path)

        def work(texts):
            ids = [bpe.encode(t) for t in texts]
            return [ids, list(map(bpe.decoded_sha256, ids))]

        return work

    return map_texts(docs, keep, text, start, "ids array<int>, decoded_sha256 string")


_LOADED: dict[str, ByteBpe] = {}


def _loaded(path: str) -> ByteBpe:
    """One encoder per worker process, so that later tasks find its states built."""
    if path not in _LOADED:
        _LOADED[path] = ByteBpe(read_ranks(path))
    return _LOADED[path]


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, ranks_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    path = tokenizer_file(ranks_file)

    def start():
        bpe = _loaded(path)

        def digests(text):
            ids = bpe.encode(text)
            return len(ids), hashlib.sha256(bpe.written_ids(ids).encode()).hexdigest(), bpe.decoded_sha256(ids)

        return lambda texts: list(zip(*map(digests, texts)))

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(read_table(spark, folder, "documents"), ["doc_id"], "text", start, columns)
