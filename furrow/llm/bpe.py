"""Byte-level BPE over whole Arrow columns.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its leading space, a number, a run of
signs) and merges inside each pre-token alone.  So a worker proves once which vocabulary strings encode, alone, to
exactly one token, and puts them into a table by hash.  Pre-tokens found there need no merging; the others are
merged by the tokenizer and remembered in the same table.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from furrow.llm.words import row_chunks, span_hashes, text_bytes

#: How byte-level BPE vocabularies of this kind cut a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Table entries (a power of two); two pre-tokens that meet in one entry displace each other.
TABLE = 1 << 20
#: Remembered token ids; beyond it, the table is emptied down to the whole tokens.
POOL = 2_000_000
#: Bytes of a pre-token that the merger still takes; its pattern fails on very long runs of white space.
LONG = 1000

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
#: Classes of the ASCII characters; texts with characters of class _OTHER are left to the tokenizer.
_ASCII = np.full(128, _OTHER, np.uint8)
_ASCII[0x21:0x7F] = _SIGN
_ASCII[[0x20, *range(0x09, 0x0E)]] = _SPACE
_ASCII[0x30:0x3A] = _DIGIT
_ASCII[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: itself, or one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every character; white space beyond ASCII and unassigned characters are _OTHER."""
    of_category = {"L": _LETTER, "N": _DIGIT, "M": _SIGN, "P": _SIGN, "S": _SIGN}
    out = np.fromiter((of_category.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[:128] = _ASCII
    return out


def _classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    out = np.where(data < 128, _ASCII[data & 127], _OTHER)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        for n in (2, 3, 4):
            at = lead[size == n]
            character = (data[at] & (0x7F >> n)).astype(np.int32)
            for k in range(1, n):
                character = character << 6 | (data[at + k] & 0x3F)
            kind = _character_classes()[character]
            for k in range(n):
                out[at + k] = kind
    return out


def pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pre-tokens of each row begin, and which rows hold bytes that this cut doesn't cover."""
    kind = _classes(data)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    space = kind == _SPACE
    start = np.ones(len(data), bool)
    start[1:] = kind[1:] != kind[:-1]
    # The last white space before a word stands apart from those before it, and a plain space joins the word.
    start[:-1] |= space[:-1] & ~space[1:]
    start[1:] &= ~((data[:-1] == 0x20) & ~space[1:])
    start |= first[:-1]
    last = offsets[1:][np.diff(offsets) > 1] - 1  # white space that ends a text stays in one piece
    last = last[space[last] & space[last - 1]]
    start[last] = first[last]
    quote = np.flatnonzero((data == 0x27) & start)
    if len(quote):
        after = np.concatenate([data, np.zeros(3, np.uint8)])
        row_end = offsets[np.searchsorted(offsets, quote, side="right")]
        one, two = after[quote + 1], after[quote + 2]
        short = np.isin(one, list(b"stmd")) & (quote + 1 < row_end)
        long = (np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & (quote + 2 < row_end)
        for at, size in ((quote[short], 2), (quote[long], 3)):
            start[at + 1] = False
            rest = at[at + size < len(data)] + size
            start[rest] = True
    bad = np.flatnonzero(kind == _OTHER)
    return start, np.unique(np.searchsorted(offsets, bad, side="right") - 1)


def token_bytes(library: Tokenizer) -> dict[bytes, int]:
    """The bytes that each token of a byte-level vocabulary stands for, with its id."""
    letters = _letters_of_bytes()
    return {bytes(map(letters.__getitem__, entry)): i for entry, i in library.get_vocab(with_added_tokens=False).items()}


class Encoder:
    """Encodes text columns; one a worker process.  With special=False, special tokens inside texts are plain text."""

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = not special
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()] if special else []
        ranks = token_bytes(self.library)
        self.merger = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.whole = self._whole_tokens(ranks)
        self._forget()

    def _whole_tokens(self, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and ids of the vocabulary strings that the tokenizer encodes, alone, as that one token."""
        texts = {}
        for entry, i in ranks.items():
            try:
                texts[entry.decode()] = i
            except UnicodeDecodeError:
                continue
        encoded = self.library.encode_batch(list(texts), add_special_tokens=False)
        whole = [(t, i) for (t, i), e in zip(texts.items(), encoded, strict=True) if e.ids == [i]]
        data, offsets = text_bytes(pa.array([t for t, _ in whole]))
        return span_hashes(data, offsets[:-1], offsets[1:]), np.array([i for _, i in whole], np.uint32)

    def _forget(self) -> None:
        keys, ids = self.whole
        self.keys, self.at, self.size = np.zeros(TABLE, np.uint64), np.zeros(TABLE, np.int32), np.zeros(TABLE, np.int32)
        self.pool, self.used = np.zeros(POOL + len(ids), np.uint32), 0
        self._remember(keys, ids, np.ones(len(ids), np.int64))

    def _remember(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        slot = (keys % np.uint64(TABLE)).astype(np.int64)
        at = self.used + np.cumsum(sizes) - sizes
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        # With repeated slots the last assignment stays, in all three alike.
        self.keys[slot], self.at[slot], self.size[slot] = keys, at, sizes

    def _whole(self, raw: bytes) -> list[int]:
        return self.library.encode(raw.decode(), add_special_tokens=False).ids

    def _merge(self, raw: bytes) -> list[int]:
        return self.merger.encode_ordinary(raw.decode()) if len(raw) <= LONG else self._whole(raw)

    def _chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of some rows, one after the other, and the number of each row."""
        flags, odd = pre_token_starts(data, offsets)
        raw = data.tobytes()
        for s in self.special:
            at = raw.find(s)
            while at >= 0:
                odd = np.append(odd, np.searchsorted(offsets, at, side="right") - 1)
                at = raw.find(s, at + 1)
        start = np.flatnonzero(flags)
        end = np.append(start[1:], len(data))
        row = np.searchsorted(start, offsets)
        keys = span_hashes(data, start, end)
        slot = (keys % np.uint64(TABLE)).astype(np.int64)
        sizes, at = self.size[slot].astype(np.int64), self.at[slot].astype(np.int64)
        skip = np.zeros(len(start), bool)
        for r in odd:
            skip[row[r]:row[r + 1]] = True
        sizes[skip] = 0
        missing = np.flatnonzero((self.keys[slot] != keys) & ~skip)
        pool = self.pool
        if len(missing):
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            merged = [self._merge(raw[start[i]:end[i]]) for i in missing[first]]
            new_sizes = np.fromiter(map(len, merged), np.int64, len(merged))
            ids = np.fromiter((i for m in merged for i in m), np.uint32, int(new_sizes.sum()))
            sizes[missing] = new_sizes[which]
            at[missing] = len(pool) + (np.cumsum(new_sizes) - new_sizes)[which]
            pool = np.concatenate([pool, ids])
        total = np.cumsum(sizes)
        ids = pool[np.repeat(at - (total - sizes), sizes) + np.arange(int(total[-1]) if len(total) else 0)]
        counts = np.diff(np.concatenate([[0], total])[row])
        if len(missing):
            if self.used + len(pool) - len(self.pool) > POOL:
                self._forget()
            if len(pool) - len(self.pool) <= POOL - self.used:
                self._remember(new, pool[len(self.pool):], new_sizes)
        if len(odd):
            parts, bounds = [], np.concatenate([[0], np.cumsum(counts)])
            own = {int(r): np.array(self._whole(raw[offsets[r]:offsets[r + 1]]), np.uint32) for r in odd}
            for r in range(len(counts)):
                parts.append(own.get(r, ids[bounds[r]:bounds[r + 1]]))
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts

    def chunks(self, column: pa.Array):
        """Yield (ids, counts) for consecutive rows of a text column; a null counts as an empty text."""
        data, offsets = text_bytes(column)
        for a, b in row_chunks(offsets):
            yield self._chunk(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


@lru_cache(maxsize=2)
def encoder(name: str, special: bool = True) -> Encoder:
    """This worker's encoder of a vocabulary that vocabulary_on_workers has sent."""
    return Encoder(SparkFiles.get(name), special)


def vocabulary_on_workers(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file, whose size is fixed, to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
