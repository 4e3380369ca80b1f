"""Counting the tokens of a SentencePiece BPE model without building them.

No piece of such a model has a space after another character, so texts fall
into independent pre-tokens: a word with the spaces before it. All new
pre-tokens of a batch lie one after the other in flat arrays of symbols. In
each round every sequence merges its lowest-ranked pair, all at the same time;
sequences without a pair left are counted and leave the arrays. Counts are
remembered, since most words come again.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .texts import map_texts, read_table, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
MAX_TOKENS = 4096
MAX_WORDS = 1_000_000  # counts remembered by a worker
LONG_WORD = 400  # symbols; beyond, pairs wait in a heap instead of in rounds over the arrays
NO_PAIR = 1 << 20


class PieceCounter:
    """Token counts of one model, which must have byte fallback and leave texts as they are."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        normal = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        pieces = [model.id_to_piece(i) for i in normal]
        number = {p: i for i, p in enumerate(pieces)}
        if (
            any(SPACE in p.lstrip(SPACE) for p in pieces)
            or not number.keys() >= set("".join(pieces))
            or model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}"
        ):
            raise ValueError(f"{path}: pieces reach over spaces or lack single characters, or texts are changed")
        # equal scores are equal ranks; of those the leftmost pair is merged first
        _, rank = np.unique([-model.get_score(i) for i in normal], return_inverse=True)
        pairs = {
            (number[p[:i]], number[p[i:]]): (int(rank[k]), k)
            for k, p in enumerate(pieces)
            for i in range(1, len(p))
            if p[:i] in number and p[i:] in number
        }
        self.pairs = pairs
        self.width = len(number) + 1  # the last number is for all other characters
        keys = np.array([a * self.width + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks, self.merged = np.append(np.array(list(pairs.values()), np.int64)[order], [[NO_PAIR, 0]], axis=0).T
        # a character that is no piece becomes one token for each of its bytes
        codes = np.arange(0x110000)
        self.tokens = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        self.symbols = np.full(0x110000, len(number))
        for char, i in number.items():
            if len(char) == 1:
                self.symbols[ord(char)] = i
                self.tokens[ord(char)] = 1
        # ASCII characters that no longer piece holds end a pre-token on both sides
        inside = set("".join(p for p in pieces if len(p) > 1))
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in inside))
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]").findall
        self.known: dict[str, int] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = left * self.width + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR), self.merged[at]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token, all merged in step."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # merging takes one token away each time
        counts = np.bincount(owner, self.tokens[codes], len(words)).astype(np.int64)
        symbol = self.symbols[codes]
        rank, merged = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), np.int64)
        rank[:-1], merged[:-1] = self._pair_ranks(symbol[:-1], symbol[1:])
        rank[np.flatnonzero(np.diff(owner))] = NO_PAIR
        while len(symbol):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank * len(rank) + np.arange(len(rank)), first)
            going = lowest < NO_PAIR * len(rank)
            at = lowest[going] % len(rank)
            counts[owner[at]] -= 1
            symbol[at] = merged[at]
            keep = np.repeat(going, np.diff(first, append=len(rank)))
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            symbol, owner, rank, merged = symbol[keep], owner[keep], rank[keep], merged[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbol) - 1)
                found, into = self._pair_ranks(symbol[left], symbol[right])
                rank[left] = np.where((right > left) & (owner[left] == owner[right]), found, NO_PAIR)
                merged[left] = into
        return counts

    def count_long_word(self, word: str) -> int:
        """Tokens of one very long pre-token, its pairs taken from a heap."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.symbols[codes].tolist()
        before, after = list(range(-1, len(symbol) - 1)), list(range(1, len(symbol) + 1))
        count = int(self.tokens[codes].sum())

        def waiting(i: int):
            if 0 <= i and after[i] < len(symbol) and (pair := (symbol[i], symbol[after[i]])) in self.pairs:
                yield self.pairs[pair][0], i, *pair

        heap = [x for i in range(len(symbol)) for x in waiting(i)]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbol[i] != left or j >= len(symbol) or symbol[j] != right:
                continue  # one of the two has merged meanwhile
            symbol[i], symbol[j] = self.pairs[left, right][1], -1
            after[i] = after[j]
            if after[j] < len(symbol):
                before[after[j]] = i
            count -= 1
            for x in (*waiting(before[i]), *waiting(i)):
                heapq.heappush(heap, x)
        return count

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, without begin and end tokens; none for empty texts."""
        split = [self.words(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        new = [w for w in set().union(*split) if w not in self.known]
        short = [w for w in new if len(w) <= LONG_WORD]
        if short:
            self.known.update(zip(short, self.count_words(short).tolist()))
        self.known.update((w, self.count_long_word(w)) for w in new if len(w) > LONG_WORD)
        return [sum(map(self.known.__getitem__, words)) for words in split]


_LOADED: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, keep: list[str], model_path: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` and each text's ``n_tokens``. NULL counts as empty; repeated rows count alike."""

    def start():
        if model_path not in _LOADED:  # later tasks of a worker find the words known
            _LOADED[model_path] = PieceCounter(model_path)
        return lambda texts: [_LOADED[model_path].count(texts)]

    return map_texts(docs, keep, text, start, "n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, ["doc_id", "n_bytes"], tokenizer_file(model))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
