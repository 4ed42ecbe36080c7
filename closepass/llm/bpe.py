"""Byte-level BPE encoding and decoding with numpy.

Texts are cut into words by the byte-level pattern (contractions, runs of
letters, of numbers, of other marks, white space).  Words met before come from
a cache; the others are encoded together: the symbols of many words lie in one
flat array, the rank of each neighbouring pair is found by binary search over
the sorted pair keys, and each round merges the lowest-ranked pair of every
word.  Decoding gathers the bytes of all ids at once.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.texts import PrefixHash, blocks, flat_texts, mix, spread
from closepass.runtime import read_table

VOCABULARY = "byte_bpe_50k.json"
SPACE, LETTER, NUMBER, OTHER = range(4)
NO_PAIR = np.iinfo(np.int64).max
# Words of more symbols are merged with a priority queue, whose cost stays near linear in their length.
LONG_WORD = 512


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        for content, i in self.special.items():
            pieces[i] = content
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_length = np.array([len(p) for p in pieces])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.byte_id = np.zeros(256, np.int64)
        for c, b in symbols.items():
            self.byte_id[b] = vocab[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.key_rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.key_rank]
        self.classes = np.full(0x110000, 255, np.uint8)
        self._forget()

    # -- cache of encoded words --------------------------------------------
    def _forget(self, bits: int = 21) -> None:
        self.slot_mask = np.uint64((1 << bits) - 1)
        self.slot_hash = np.zeros(1 << bits, np.uint64)
        self.slot_start = np.zeros(1 << bits, np.int64)
        self.slot_length = np.zeros(1 << bits, np.int32)
        self.store, self.stored = np.zeros(1 << 22, np.uint16 if len(self.piece_length) <= 1 << 16 else np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        if self.stored + len(ids) > len(self.store):
            old = self.store
            self.store = np.zeros(max(2 * len(old), self.stored + len(ids)), old.dtype)
            self.store[: self.stored] = old[: self.stored]
        at = self.stored
        self.store[at : at + len(ids)] = ids
        self.stored += len(ids)
        return at

    # -- words ---------------------------------------------------------------
    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Each byte's class; a character of several bytes gives all of them its class."""
        out = _ASCII_CLASS[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            first = data[lead].astype(np.int32)
            length = 2 + (first >= 0xE0) + (first >= 0xF0)
            point = first & np.array([0, 0, 0x1F, 0x0F, 0x07])[length]
            for k in (1, 2, 3):
                more = length > k
                point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
            for c in np.unique(point[self.classes[point] == 255]).tolist():
                self.classes[c] = _class_of(chr(c))
            kind = self.classes[point]
            for k in range(4):
                more = length > k
                out[lead[more] + k] = kind[more]
        return out

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Start of every word, and the ids of words that are special tokens by start."""
        n = len(data)
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        special: dict[int, int] = {}
        raw = None
        for content, i in self.special.items():
            if np.any(data == content[0]):
                raw = raw or data.tobytes()
                at = raw.find(content)
                while at >= 0:
                    if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(content) - 1, "right"):
                        special[at] = i
                        at = raw.find(content, at + len(content))
                    else:
                        at = raw.find(content, at + 1)
        if special:
            edges = [x for at, i in special.items() for x in (at, at + int(self.piece_length[i]))]
            begins = np.unique(np.concatenate([begins, [x for x in edges if x < n]]).astype(np.int64))
        kind = self._byte_classes(data)
        start = np.ones(n, bool)
        start[1:] = kind[1:] != kind[:-1]
        start[begins] = True
        segment_end = np.zeros(n + 1, bool)
        segment_end[begins] = True
        segment_end[n] = True
        # The last white space before a word stands alone, or joins the word if it is a blank.
        follows = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~segment_end[1:-1]) + 1
        last = follows - 1
        while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
            last[inner] -= 1
        start[last] = True
        start[follows] = data[last] != 0x20
        # Contractions.
        quote = np.flatnonzero(data == 0x27)
        quote = quote[start[quote]]
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        ends = np.append(begins, n)
        room = ends[np.searchsorted(ends, quote, "right")] - quote if len(quote) else quote
        one, two = padded[quote + 1].astype(np.int32), padded[np.minimum(quote + 2, n + 1)].astype(np.int32)
        short = np.isin(one, _bytes("stmd")) & (room >= 2)
        long = np.isin(one << 8 | two, [a << 8 | b for a, b in (b"re", b"ve", b"ll")]) & (room >= 3)
        start[quote[short | long] + 1] = False
        for mask, size in ((short, 2), (long, 3)):
            after = quote[mask] + size
            start[after[after < n]] = True
        for at, i in special.items():
            start[at + 1 : at + int(self.piece_length[i])] = False
        return np.flatnonzero(start), special

    # -- merging -----------------------------------------------------------------
    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.key_rank[at], NO_PAIR)

    def _merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and id counts of words whose byte symbols lie end to end."""
        word, done = np.arange(len(lengths)), []
        rank = np.full(len(symbols), NO_PAIR)
        rank[:-1] = self._ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = NO_PAIR
        while len(word):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == NO_PAIR
            if over.any():
                gone = np.repeat(over, lengths)
                done.append((word[over], lengths[over], symbols[gone]))
                symbols, rank = symbols[~gone], rank[~gone]
                word, lengths, lowest = word[~over], lengths[~over], lowest[~over]
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # Of overlapping pairs (a, a, a) every other one merges, from the left.
            fresh = np.append(True, np.diff(hit) > 1)
            run = np.arange(len(hit)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[run % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            owner = np.repeat(np.arange(len(word)), lengths)
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            lengths = lengths - np.bincount(owner[hit], minlength=len(word))
            moved = np.cumsum(keep) - 1
            symbols, rank, owner, at = symbols[keep], rank[keep], owner[keep], moved[hit]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            redo = np.flatnonzero(changed)
            following = np.minimum(redo + 1, len(symbols) - 1)
            inside = (owner[following] == owner[redo]) & (following > redo)
            rank[redo] = np.where(inside, self._ranks(symbols[redo], symbols[following]), NO_PAIR)
        ids = np.concatenate([d[2] for d in done])
        count = np.concatenate([d[1] for d in done])
        order = np.argsort(np.concatenate([d[0] for d in done]))
        starts = (np.cumsum(count) - count)[order]
        return ids[spread(starts, count[order])], count[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """One long word, by a queue of its pairs in order of rank and place."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        ranks = self._ranks(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        queue = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r != NO_PAIR]
        heapq.heapify(queue)
        while queue:
            r, i, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = int(self.merged[r]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    key = symbols[x] << 32 | symbols[y]
                    at = int(np.searchsorted(self.keys, key))
                    if at < len(self.keys) and self.keys[at] == key:
                        heapq.heappush(queue, (int(self.key_rank[at]), x, symbols[x], symbols[y]))
        return [s for s in symbols if s >= 0]

    # -- texts -------------------------------------------------------------------
    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (unsigned 32-bit) of texts that lie end to end, and the number of ids of each."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if self.stored > 1 << 25:
            self._forget()
        start, special = self.words(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = mix(PrefixHash(data).of(start, end) + (end - start).astype(np.uint64)) | np.uint64(1)
        slot = (hashes & ~np.uint64(1)) >> np.uint64(1) & self.slot_mask
        slot = slot.astype(np.int64)
        known = self.slot_hash[slot] == hashes
        at, count = self.slot_start[slot], self.slot_length[slot].astype(np.int64)
        new = np.flatnonzero(~known)
        if len(new):
            _, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            size = end[first] - start[first]
            where, made = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
            usual = np.flatnonzero(size <= LONG_WORD)
            if len(usual):
                bytes_of = data[spread(start[first[usual]], size[usual])]
                ids, n = self._merge_words(self.byte_id[bytes_of], size[usual])
                where[usual], made[usual] = self._keep(ids) + np.cumsum(n) - n, n
            for k in np.flatnonzero(size > LONG_WORD):
                s = start[first[k]]
                ids = np.array(self._merge_long(self.byte_id[data[s : s + size[k]]].tolist()))
                where[k], made[k] = self._keep(ids), len(ids)
            at[new], count[new] = where[back], made[back]
            into = slot[first]
            self.slot_hash[into] = hashes[first]
            # Words that share a slot: the last write holds in all three arrays alike.
            self.slot_start[into], self.slot_length[into] = where, made
        for place, i in special.items():
            k = int(np.searchsorted(start, place))
            at[k], count[k] = self._keep(np.array([i])), 1
        ids = self.store[spread(at, count)].astype(np.uint32)
        total = np.concatenate([[0], np.cumsum(count)])
        return ids, np.diff(total[np.searchsorted(start, offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of id sequences that lie end to end; bytes that are not UTF-8 become U+FFFD."""
        size = self.piece_length[ids]
        data = self.piece_bytes[spread(self.piece_start[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def _bytes(text: str) -> list[int]:
    return list(text.encode())


def _class_of(c: str) -> int:
    if regex.match(r"\s", c) and c not in "\x1c\x1d\x1e\x1f":
        return SPACE
    return LETTER if regex.match(r"\p{L}", c) else NUMBER if regex.match(r"\p{N}", c) else OTHER


_ASCII_CLASS = np.array([_class_of(chr(b)) if b < 128 else OTHER for b in range(256)], np.uint8)


def vocabulary_path(path: str | None = None) -> str:
    """A tokenizer file, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The vocabulary, read once in each Python process."""
    return ByteBPE(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode the whole text of every document.

    Returns ``doc_id``, ``n_tokens`` and ``ids``, the token ids as
    little-endian unsigned 32-bit integers.  One row comes back for each row
    that goes in, repeated ids and null ids included; a null text counts as
    empty and has no ids.  Strings of special tokens become their ids.  Other
    columns are left out.  ``tokenizer``: a file of a byte-level BPE
    vocabulary, which every worker can read.
    """
    path = vocabulary_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for a, b in blocks(offsets):
                ids, counts = bpe.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                edges = np.concatenate([[0], np.cumsum(counts)]) * 4
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), b - a, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts), packed.cast(pa.binary())], ["doc_id", "n_tokens", "ids"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode the ``ids`` of :func:`encode_documents`; adds ``text``, special tokens included."""
    path = vocabulary_path(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            data, offsets = flat_texts(batch.column(2).cast(pa.large_binary()))
            for a, b in blocks(offsets):
                ids = np.frombuffer(data[offsets[a] : offsets[b]].tobytes(), "<u4")
                texts = bpe.decode(ids, np.diff(offsets[a : b + 1]) // 4)
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kept = encoded.select("doc_id", "n_tokens", "ids")
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(decode, f"doc_id {id_type}, n_tokens long, ids binary, text string")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
