"""Byte-pair encoding of whole texts with a word-level vocabulary file, and decoding.

Which pair to merge next comes from a segment tree over the ranks of a word's adjacent pairs: its root is the
leftmost pair of the lowest rank. After a merge three leaves change, and just their paths to the root are
renewed, until no pair can be merged. The trees of many words stand side by side in one array, so each step
is taken for all of them at once; where few words have about the same length, as very long ones do, each has a tree of its own. A word's encoding is remembered for as long as the task runs.

The vocabulary file is in the format of the ``tokenizers`` library and holds a BPE model whose words end in a
suffix, with text put in composed form and lower case and white space dropped. Special tokens written out in
a text become their ids. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.tables import per_text
from mezze.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
REMEMBERED_WORDS = 400_000
TREE_CELLS = 1 << 21
#: Up to so many words of about the same length are merged one by one.
FEW = 32
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself where it is
    printable Latin-1, else the next free code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(vocab) + len(spec["added_tokens"])
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (vocab | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str | int, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = {i: np.uint32(i).tobytes() for i in self.special.values()}

    def _words(self, text: str) -> list[str | int]:
        """What white space separates, normalised; special tokens stand as their ids."""
        if self.split_special and (parts := self.split_special.split(text))[1:]:
            return list(chain.from_iterable([self.special[p]] if k % 2 else self._words(p) for k, p in enumerate(parts)))
        # A capital sigma becomes the same small letter wherever it stands in a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also parts words at four control characters that are no white space.
        return regex.split(r"\s+", text) if re.search("[\x1c-\x1f]", text) else text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        split = [self._words(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        parted = [self.pieces.findall(w) for w in new]
        pieces = list(set(chain.from_iterable(parted)))
        ids = dict(zip(pieces, self._merge([p.encode("utf-8", "surrogatepass") for p in pieces])))
        self.known.update((w, b"".join([ids[p] for p in ps])) for w, ps in zip(new, parted))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' text, parted by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _merge(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            alike = np.flatnonzero(widths == width)
            step = max(1, TREE_CELLS // width)
            for at in range(0, len(alike), step):
                some = alike[at : at + step]
                if len(some) <= FEW:
                    for k in some.tolist():
                        out[k] = self._merge_alone(words[k], width)
                    continue
                for k, ids in zip(some.tolist(), self._merge_side_by_side([words[k] for k in some], lengths[some], width)):
                    out[k] = ids
        return out

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of the pair (left, right) as one number; the highest if there is no such merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        there = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(there, self.pair_ranks[at] * width + position, _NONE)

    def _merge_side_by_side(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[bytes]:
        n = len(words)
        rows = np.arange(n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        ids[:, :width] = np.where(np.arange(width) < lengths[:, None], self.inner[raw], -1)
        ids[rows, lengths - 1] = self.final[raw[rows, lengths - 1]]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.r_[width, np.arange(width)], (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._leaf(ids[:, :width], ids[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < _NONE]):
            rank, left = np.divmod(tree[rows, 1], width)
            right, previous = after[rows, left], before[rows, left]
            following = after[rows, right]
            ids[rows, left], ids[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, following] = following, left
            self._renew(tree, rows, right, np.full(len(rows), _NONE), width)
            self._renew(tree, rows, left, self._leaf(self.merged[rank], ids[rows, following], left, width), width)
            some = previous < width
            rows_, previous, rank = rows[some], previous[some], rank[some]
            self._renew(tree, rows_, previous, self._leaf(ids[rows_, previous], self.merged[rank], previous, width), width)
        flat = ids[:, :width]
        kept = flat >= 0
        ends = np.cumsum(kept.sum(1)) * 4
        data = flat[kept].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_alone(self, word: bytes, width: int) -> bytes:
        ids = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.final[word[-1]])]
        n, size, ranks = len(ids), self.size, self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def leaf(left: int, right: int) -> int:
            rank = ranks.get(ids[left] * size + ids[right]) if right < n else None
            return _NONE if rank is None else rank * width + left

        tree = [_NONE] * width + [leaf(i, i + 1) for i in range(n)] + [_NONE] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def renew(position: int, lowest: int) -> None:
            node = position + width
            tree[node] = lowest
            while node > 1:
                lowest = min(lowest, tree[node ^ 1])
                node >>= 1
                if tree[node] == lowest:  # nothing changes above
                    return
                tree[node] = lowest

        while tree[1] < _NONE:
            rank, left = divmod(tree[1], width)
            right = after[left]
            following = after[left] = after[right]
            if following < n:
                before[following] = left
            ids[left], ids[right] = int(self.merged[rank]), -1
            renew(right, _NONE)
            renew(left, leaf(left, following))
            if before[left] >= 0:
                renew(before[left], leaf(before[left], left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    @staticmethod
    def _renew(tree: np.ndarray, rows: np.ndarray, position: np.ndarray, leaf: np.ndarray, width: int) -> None:
        node = position + width
        tree[rows, node] = leaf
        while width > 1:
            leaf = np.minimum(leaf, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = leaf
            width //= 2


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id and ids, the array of its text's token ids."""

    def make():
        bpe = WordBpe(vocabulary)
        return lambda texts: {"ids": [np.frombuffer(i, "<u4").astype(np.int32) for i in bpe.encode(texts)]}

    return per_text(docs.select("doc_id", "text"), "doc_id long, ids array<int>", make)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text that an array of token ids stands for; null for a null array."""
    bpe: list[WordBpe] = []

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        if not bpe:
            bpe.append(WordBpe(vocabulary))
        return pd.Series([None if a is None else bpe[0].decode(np.asarray(a, "<u4").tobytes()) for a in arrays], dtype=object)

    return decode(ids)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and SHA-256 digests of its ids (as little-endian unsigned
    32-bit numbers) and of the text decoded from them, to compare encoders over a whole corpus."""

    def make():
        bpe = WordBpe(vocabulary)

        def compute(texts):
            ids = bpe.encode(texts)
            return {
                "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids],
            }

        return compute

    return per_text(docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def subword_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")), vocabulary_path())
