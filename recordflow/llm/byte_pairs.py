"""Byte-level BPE for whole tables: encoding to ids and decoding back.

Each task encodes the distinct pieces of its texts together. Pieces of similar
length are the rows of one padded matrix of ids. In every round each row merges
its leftmost pair of least rank, which a hash table of all pairs names, and the
matrix closes up by one column. Finished rows leave it.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import table, text_chunks
from recordflow.llm.vocabulary import STRETCH, PieceCache, vocabulary_path

#: How texts are cut before merging; no token crosses a cut.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces of up to so many bytes share a matrix; longer ones are merged by a heap.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128)
#: Rank of a pair that does not merge.
NEVER = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table from pairs of ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = int(len(merged) * 4).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NEVER, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        merged, at = merged.astype(np.int32), self._home(keys)
        while len(keys):
            # Of the keys that want a free slot, one takes it; the others move on.
            slots, first = np.unique(at, return_index=True)
            first = first[self.keys[slots] < 0]
            self.keys[at[first]], self.merged[at[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, merged, at = keys[rest], merged[rest], (at[rest] + 1) & (len(self.keys) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, ``NEVER`` where it does not."""
        keys = (left.astype(np.int64) << 32) | right
        at = self._home(keys)
        found, out = self.keys[at], self.merged[at]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[at[open_]]
            out[open_] = self.merged[at[open_]]
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return np.where(self.keys[at] == keys, out, NEVER)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file has a line per token, with its bytes in base64 and its rank,
    which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id of a rank file."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class ByteMerges:
    """The merges of a rank file."""

    def __init__(self, path: str):
        self.ranks, self.tokens = read_ranks(path), token_bytes(path)
        look = self.ranks.get
        pairs = [(look(t[:cut]), look(t[cut:]), r) for t, r in self.ranks.items() for cut in range(1, len(t))]
        self.pairs = PairTable(*np.array([p for p in pairs if p[0] is not None and p[1] is not None]).T)
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def merge_rows(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of pieces of two bytes or more, by rounds over one matrix."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[inside] = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.where(inside[:, 1:], self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1), NEVER)
        rows, out = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            each = np.arange(len(rows))
            merged = ranks[each, at] if ranks.shape[1] else np.full(len(rows), NEVER)
            done = merged == NEVER
            if done.any():
                for row, n, found in zip(rows[done].tolist(), lengths[done].tolist(), ids[done].tolist(), strict=True):
                    out[row] = found[:n]
                going = ~done
                rows, lengths, ids, ranks, at, merged = rows[going], lengths[going], ids[going], ranks[going], at[going], merged[going]
                each = np.arange(len(rows))
                if not len(rows):
                    break
            # The right half of the pair goes; what follows it moves one to the left.
            ids[each, at] = merged
            width = ids.shape[1]
            stay = np.ones(ids.size, bool)
            stay[each * width + at + 1] = False
            ids = ids.ravel()[stay].reshape(len(rows), width - 1)
            stay = np.ones(ranks.size, bool)
            stay[each * (width - 1) + at] = False
            ranks = ranks.ravel()[stay].reshape(len(rows), width - 2)
            lengths = lengths - 1
            near = np.flatnonzero(at > 0)
            left = at[near] - 1
            ranks[near, left] = self.pairs(ids[near, left], ids[near, left + 1])
            near = np.flatnonzero(at + 1 < lengths)
            left = at[near]
            ranks[near, left] = self.pairs(ids[near, left], ids[near, left + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, where a heap finds the next pair."""
        ids, end = self.letters[np.frombuffer(piece, np.uint8)].tolist(), len(piece)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap: list[tuple[int, int]] = []

        def rank(at: int) -> int | None:
            if at < 0 or ids[at] < 0 or after[at] == end:
                return None
            return self.ranks.get(self.tokens[ids[at]] + self.tokens[ids[after[at]]])

        def offer(at: int) -> None:
            if (found := rank(at)) is not None:
                heapq.heappush(heap, (found, at))

        for at in range(end):
            offer(at)
        while heap:
            merged, at = heapq.heappop(heap)
            if rank(at) != merged:  # an earlier merge took one of the two
                continue
            gone = after[at]
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[at] < end:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of stretches of text that no token crosses."""
        ids: dict[str, list[int]] = {}
        cut, rest = {}, {}
        for piece in pieces:
            # Letters alone, with or without a space before them, are one part.
            parts = (piece,) if piece[piece[0] == " " :].isalpha() else cut.setdefault(piece, SPLIT.findall(piece))
            for part in parts:
                data = part.encode()
                if (rank := self.ranks.get(data)) is not None:
                    ids[part] = [rank]
                else:
                    rest[part] = data
        names, sizes = list(rest), np.fromiter(map(len, rest.values()), np.int64, len(rest))
        width = np.searchsorted(WIDTHS, sizes)
        for w in np.unique(width).tolist():
            group = [names[i] for i in np.flatnonzero(width == w).tolist()]
            if w == len(WIDTHS):
                ids.update((part, self.merge_long(rest[part])) for part in group)
            else:
                ids.update(zip(group, self.merge_rows([rest[part] for part in group]), strict=True))
        return [[i for part in cut[p] for i in ids[part]] if p in cut else ids[p] for p in pieces]


@lru_cache(maxsize=1)
def rank_encoder(path: str) -> PieceCache:
    """Encoder for a rank file; tasks in one process share it."""
    return PieceCache(ByteMerges(path).encode_pieces, STRETCH, marks=True, capacity=500_000)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs(doc_id, text)`` by the rank file
    ``ranks``. A null or empty text has no ids; repeated rows are all kept, and
    other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for chunk in text_chunks(batches, limit=2 << 20):
            ids = encoder.encode(chunk["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids).view(np.int32))
            yield pa.record_batch([chunk["doc_id"], pa.ListArray.from_arrays(ends, values)], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for. Ids
    that the file does not hold fail the job."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_bytes(ranks).__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, 500):  # small parts bound the memory
                part = batch.slice(first, 500)
                ends, ids = part["ids"].offsets.to_numpy(), part["ids"].values.to_numpy()
                texts = [b"".join(map(token, ids[start:end].tolist())) for start, end in zip(ends, ends[1:])]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")


def round_trip_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode the corpus, decode the ids, and describe both by digests."""
    ranks = vocabulary_path("byte_bpe_50k.tiktoken")
    rows = decode_ids(encode_texts(table(spark, root, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
