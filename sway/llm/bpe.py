"""Byte-pair encoding of whole texts with a published word-level vocabulary.

The vocabulary is a ``tokenizers`` JSON file whose text is lower-cased, whose
white space only separates, and whose words end in a suffix token.  Merging
works on a segment tree over the ranks of adjacent pairs: the root is the
lowest-ranked pair, the leftmost one among equals; merging it changes at most
three leaves, and each change climbs the tree in logarithmic time.  Words of
one size class share a tree array, so numpy runs one merge of every word at
once.

White-space separated chunks repeat a lot, so an encoder remembers the codes
of the chunks it has met.  The memory is bounded: it holds the chunks met
lately, and drops those not met since it was last full.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import regex
from tokenizers import Tokenizer

NONE = np.iinfo(np.int64).max
# str.split() also separates at these, which are ordinary symbols to the vocabulary's pattern.
SEPARATORS_OF_PYTHON = regex.compile("[\x1c-\x1f]")
CHUNKS = regex.compile(r"\P{White_Space}+")
# From here on, which characters are letters depends on the Unicode version that the vocabulary's library follows.
FIRST_FOREIGN = "\u0250"
# Words of more bytes than 2 to this power merge one at a time.
SHARED_LEVELS = 8


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbol = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbol[b] for b in range(256)]


class Encoder:
    """Encodes texts to ids and ids back to the joined token strings.

    Chunks met among the last ``remember`` distinct ones, at least, are remembered.
    """

    def __init__(self, vocabulary: str, remember: int = 300_000):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        model, ids = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in ids.items()} | {a["id"]: a["content"] for a in spec["added_tokens"]}
        self.added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.word = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.library = Tokenizer.from_file(vocabulary)
        symbols = byte_symbols()
        self.byte = {ord(s): b for b, s in enumerate(symbols)}
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + suffix] for s in symbols])
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([(ids[a] << 20) | ids[b] for a, b in pairs])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.remember = remember
        self.chunks: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        split = [self._split(t) if t else [] for t in texts]
        if len(self.chunks) > self.remember:
            self.chunks, self.earlier = {}, self.chunks
        known, earlier = self.chunks, self.earlier
        met = set().union(*split).difference(known)
        known.update((c, earlier[c]) for c in met & earlier.keys())
        fresh = [c for c in met if c not in earlier]
        known.update(zip(fresh, self._encode_chunks(fresh)))
        return [b"".join([known[c] for c in chunks]) for chunks in split]

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by spaces: the vocabulary defines no decoder of its own."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])

    @staticmethod
    def _split(text: str) -> list[str]:
        return CHUNKS.findall(text) if SEPARATORS_OF_PYTHON.search(text) else text.split()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        words: dict[str | bytes, int] = {}
        plans = [self._plan(c, words) for c in chunks]
        codes = self.merge([w.encode() if isinstance(w, str) else w for w in words])
        return [b"".join([codes[p] if p >= 0 else (-p - 1).to_bytes(4, "little") for p in plan]) for plan in plans]

    def _plan(self, chunk: str, words: dict[str | bytes, int]) -> list[int]:
        """Places of the chunk's words in ``words``; an added token is -1 - its id."""
        if "<" in chunk and self.at_added.search(chunk):
            out = []
            for part in self.at_added.split(chunk):
                out += [-1 - self.added[part]] if part in self.added else self._plan(part, words)
            return out
        if not chunk.isascii():
            if max(chunk) >= FIRST_FOREIGN:
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
                return [words.setdefault(bytes(map(self.byte.get, map(ord, w))), len(words)) for w, _ in found]
            chunk = unicodedata.normalize("NFC", chunk)
        plain = chunk.lower()
        if plain.isalpha():
            return [words.setdefault(plain, len(words))]
        return [words.setdefault(w, len(words)) for w in self.word.findall(plain)]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, given as its bytes."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        depth = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int) if words else lengths
        for levels in np.unique(depth):
            places = np.flatnonzero(depth == levels)
            if levels > SHARED_LEVELS:
                for place in places:
                    out[place] = self._merge_long(words[place], int(levels))
                continue
            step = max(1, (1 << 20) >> int(levels))
            for at in range(0, len(places), step):
                part = places[at:at + step]
                for place, ids in zip(part, self._merge_class([words[i] for i in part], lengths[part], int(levels))):
                    out[place] = ids
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 20) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def _merge_class(self, words: list[bytes], lengths: np.ndarray, levels: int) -> list[bytes]:
        """Merge words of at most ``2 ** levels`` bytes; each column is a word, each row a place in it."""
        leaves, n = 1 << levels, len(words)
        raw = np.frombuffer(b"".join([w.ljust(leaves, b"\0") for w in words]), dtype=np.uint8).reshape(n, leaves).T
        row, column = np.arange(leaves)[:, None], np.arange(n)
        # One more row on either side of a word holds -1: no symbol.
        symbol = np.full((leaves + 2, n), -1, dtype=np.int64)
        symbol[1:-1] = np.where(row < lengths, self.inner[raw], -1)
        symbol[lengths, column] = self.final[raw[lengths - 1, column]]
        after = np.repeat(np.arange(1, leaves + 3)[:, None], n, axis=1)
        before = after - 2
        tree = np.full((2 * leaves, n), NONE, dtype=np.int64)
        rank = self._ranks(symbol[1:-1], symbol[2:])
        tree[leaves:] = np.where(rank >= 0, (rank << levels) | row, NONE)
        half = leaves
        while half > 1:
            tree[half // 2:half] = np.minimum(tree[half:2 * half:2], tree[half + 1:2 * half:2])
            half //= 2

        def put(leaf: np.ndarray, value: np.ndarray, word: np.ndarray) -> None:
            at = leaf + leaves
            tree[at, word] = value
            for _ in range(levels):
                at >>= 1
                tree[at, word] = np.minimum(tree[2 * at, word], tree[2 * at + 1, word])

        def pair(left: np.ndarray, word: np.ndarray) -> np.ndarray:
            rank = self._ranks(symbol[left, word], symbol[after[left, word], word])
            return np.where(rank >= 0, (rank << levels) | (left - 1), NONE)

        word = np.flatnonzero(tree[1] != NONE)
        while len(word):
            best = tree[1, word]
            here = (best & (leaves - 1)) + 1
            gone = after[here, word]
            then = after[gone, word]
            symbol[here, word] = self.merged[best >> levels]
            symbol[gone, word] = -1
            after[here, word], before[then, word] = then, here
            put(gone - 1, np.full(len(word), NONE), word)
            put(here - 1, pair(here, word), word)
            left = before[here, word]
            inner = left > 0
            if inner.any():
                put(left[inner] - 1, pair(left[inner], word[inner]), word[inner])
            word = word[tree[1, word] != NONE]
        ids = symbol[1:-1].T
        kept = ids >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        data = ids[kept].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _merge_long(self, word: bytes, levels: int) -> bytes:
        """The same merging for a single long word."""
        leaves, n = 1 << levels, len(word)
        symbol = [*self.inner[list(word[:-1])].tolist(), int(self.final[word[-1]])]
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        known = self.pair_of
        tree = [NONE] * (2 * leaves)

        def rank(left: int) -> int:
            right = after[left]
            found = known.get((symbol[left], symbol[right])) if right < n else None
            return NONE if found is None else (found << levels) | left

        tree[leaves:leaves + n] = map(rank, range(n))
        for at in range(leaves - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])
        while tree[1] != NONE:
            here = tree[1] & (leaves - 1)
            gone = after[here]
            symbol[here] = int(self.merged[tree[1] >> levels])
            symbol[gone] = -1
            after[here] = after[gone]
            if after[gone] < n:
                before[after[gone]] = here
            for leaf in (gone, here, before[here]):
                if leaf >= 0:
                    at = leaf + leaves
                    tree[at] = NONE if leaf == gone else rank(leaf)
                    while at > 1:
                        at >>= 1
                        tree[at] = min(tree[2 * at], tree[2 * at + 1])
        return np.array([s for s in symbol if s >= 0], dtype="<u4").tobytes()

    @functools.cached_property
    def pair_of(self) -> dict[tuple[int, int], int]:
        """Rank of each mergeable pair of ids."""
        return {(int(k) >> 20, int(k) & 0xFFFFF): int(r) for k, r in zip(self.pair_keys, self.pair_ranks)}


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """This process's encoder of a vocabulary file."""
    return Encoder(vocabulary)
