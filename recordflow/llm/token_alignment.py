"""Which tokens of two tokenizers stand for the same parts of a text.

Whole texts are tokenised by both. Where tokens of both end at one byte and a
token that starts with a space follows, the text is cut into windows. Most
windows recur, so each task aligns a window once and finds it again by its ids.

How many documents link two tokens is known only once all are aligned. So a
block of documents lists its linked pairs of tokens, each pair once; the counts
come back to the block, whose documents then sum them up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.hashing import Powers, Spans, text_bytes
from recordflow.llm.tables import staged, table, text_chunks
from recordflow.llm.vocabulary import PieceCache, bpe_encoder, byte_letters, vocabulary_path

DOCUMENT = "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary, names binary, holders binary"
SPACE_MARK = "▁"
#: What may follow an id in the text of groups: another one of its side, the other side, a group, a window.
MARKS = ",|;\n"
#: Pieces that a task keeps for each tokenizer, beside the windows.
KNOWN_PIECES = 400_000
#: No piece reaches over the start of a run of spaces or of a new line.
PIECES = re.compile(r" +[^ \n]*|\n+[^ \n]*")


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceCache:
    """Encoder for a SentencePiece model with byte fallback, for texts that
    start with a space; tasks in one process share it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    space = model.piece_to_id(SPACE_MARK)

    def encode(pieces: list[str]) -> list[list[int]]:
        # The model puts a space before every text, which is a token of its own before a new line.
        found = model.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
        return [ids[1:] if p[0] == "\n" else ids or [space] for p, ids in zip(pieces, found, strict=True)]

    return PieceCache(encode, PIECES, capacity=KNOWN_PIECES)


@lru_cache(maxsize=1)
def bpe_bytes(path: str) -> list[bytes]:
    """The bytes of each token of a byte-level BPE file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    byte = {letter: b for b, letter in byte_letters().items()} | {chr(b): b for b in range(256) if b not in byte_letters()}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


@lru_cache(maxsize=1)
def piece_bytes(path: str) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in pieces]


class Tokens:
    """The bytes of a vocabulary's tokens, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def give_back(self, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
        """Whether the ids of each text stand for exactly its bytes."""
        joined, text = np.concatenate(ids), np.frombuffer(b"".join(texts), np.uint8)
        sizes, lengths = self.sizes[joined], np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        same = np.diff(ends[np.cumsum([0, *map(len, ids)])]) == lengths
        if not same.all():
            return np.array([b"".join(map(self.tokens.__getitem__, i.tolist())) == t for i, t in zip(ids, texts, strict=True)])
        at = np.arange(len(text)) + np.repeat(self.starts[joined] - ends[:-1], sizes)
        same[np.searchsorted(np.cumsum(lengths), np.flatnonzero(self.data[at] != text), side="right")] = False
        return same


class Windows:
    """The alignments of the windows seen so far, numbered in order.

    ``pairs`` numbers the linked pairs of ids. From ``starts[w]`` on, ``places``
    and ``times`` list the links of window ``w``.
    """

    def __init__(self, bpe: str, pieces: str):
        self.vocabularies = Tokens(bpe_bytes(bpe)), Tokens(piece_bytes(pieces))
        self.marked = [f"{i}{mark}" for i in range(max(len(v.tokens) for v in self.vocabularies)) for mark in MARKS]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.pairs: dict[int, int] = {}
        self.starts, self.places, self.times = array("q", [0]), array("I"), array("q")

    def align(self, ids: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Cut new windows into the groups between shared ends, and note their
        links. ``counts`` are the ids of each window, which follow each other."""
        a_ends, b_ends = (np.cumsum(v.sizes[i]) for v, i in zip(self.vocabularies, ids, strict=True))
        at = np.searchsorted(b_ends, a_ends)
        is_shared = b_ends[at] == a_ends
        a_stops, b_stops = np.flatnonzero(is_shared) + 1, at[is_shared] + 1
        a_starts, b_starts = np.append(0, a_stops[:-1]), np.append(0, b_stops[:-1])
        n_a, n_b = a_stops - a_starts, b_stops - b_starts
        a, b = (i.astype(np.int64) for i in ids)
        # The A tokens of a group are written before its B tokens, each with the mark that follows it.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(b_starts, n_a)] = a * len(MARKS)
        written[np.arange(len(b)) + np.repeat(a_stops, n_b)] = b * len(MARKS)
        written[a_stops + b_starts - 1] += MARKS.index("|")
        written[a_stops + b_stops - 1] += MARKS.index(";")
        written[np.cumsum(counts[0]) + np.cumsum(counts[1]) - 1] += MARKS.index("\n") - MARKS.index(";")
        self.groups += "".join(map(self.marked.__getitem__, written.tolist())).split("\n")[:-1]

        window = np.searchsorted(np.cumsum(counts[0]), a_stops)
        links = n_a * n_b
        group = np.repeat(np.arange(len(links)), np.where(links <= 64, links, 0))
        nth = np.arange(len(group)) - np.searchsorted(group, group)
        pairs = [a[a_starts[group] + nth // n_b[group]] << 32 | b[b_starts[group] + nth % n_b[group]]]
        of, times = [window[group]], [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(links > 64):  # long groups repeat their ids
            (x, n), (y, m) = (np.unique(i[s:e], return_counts=True) for i, s, e in ((a, a_starts[g], a_stops[g]), (b, b_starts[g], b_stops[g])))
            pairs.append((x[:, None] << 32 | y).ravel())
            times.append(np.outer(n, m).ravel())
            of.append(np.full(len(x) * len(y), window[g]))
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        places = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in distinct.tolist()], np.uint32)[place]
        of = np.concatenate(of)
        order = np.argsort(of, kind="stable")
        self.starts.frombytes((len(self.places) + np.cumsum(np.bincount(of, minlength=len(counts[0])))).tobytes())
        self.places.frombytes(places[order].tobytes())
        self.times.frombytes(np.concatenate(times)[order].tobytes())

    def number_all(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
        """Numbers of the windows between ``cuts``, which are given for each
        vocabulary. Hashes find repeated windows, whose ids are then compared."""
        starts, stops = [np.append(0, c[:-1]) for c in cuts], cuts
        powers = Powers()
        keys = [Spans(i.astype(np.uint64) + np.uint64(1), powers)(s, e) for i, s, e in zip(ids, starts, stops, strict=True)]
        _, first, of = np.unique(keys[0] ^ (keys[1] * np.uint64(3)), return_index=True, return_inverse=True)
        like = first[of]
        for i, s, e in zip(ids, starts, stops, strict=True):
            sizes = e - s
            like = np.where(sizes == sizes[like], like, np.arange(len(like)))
            differs = i != i[np.minimum(np.arange(len(i)) + np.repeat(s[like] - s, sizes), len(i) - 1)]
            odd = np.repeat(np.arange(len(like)), sizes)[differs]
            like[odd] = odd
        wanted, of = np.unique(like, return_inverse=True)
        a, b = (i.tobytes() for i in ids)
        bounds = [(x[wanted] * 4).tolist() for x in (starts[0], stops[0], starts[1], stops[1])]
        keys = [b"%d %b%b" % (j - i, a[i:j], b[k:m]) for i, j, k, m in zip(*bounds, strict=True)]
        new = {key: n for n, key in enumerate(keys) if key not in self.numbers}
        if new:
            which = wanted[list(new.values())]
            counts = [(e - s)[which] for s, e in zip(starts, stops, strict=True)]
            tokens = [i[np.arange(n.sum()) + np.repeat(s[which] - np.cumsum(n) + n, n)] for i, s, n in zip(ids, starts, counts, strict=True)]
            self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
            self.align(tokens, counts)
        return np.array(list(map(self.numbers.__getitem__, keys)), np.int64)[of]

    def per_document(self, windows: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and times linked for the windows of some documents,
        in order of the first two and each combination once."""
        seen, often = np.unique(documents << 32 | windows, return_counts=True)
        starts, places, times = (np.frombuffer(x, t) for x, t in ((self.starts, np.int64), (self.places, np.uint32), (self.times, np.int64)))
        window = seen & 0xFFFFFFFF
        sizes = starts[window + 1] - starts[window]
        at = np.arange(sizes.sum()) + np.repeat(starts[window] - np.cumsum(sizes) + sizes, sizes)
        keys = np.repeat(seen >> 32 << 32, sizes) | places[at]
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], (times[at] * np.repeat(often, sizes))[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.add.reduceat(weights, first) if len(first) else weights


@lru_cache(maxsize=1)
def known_windows(bpe: str, pieces: str) -> Windows:
    """The windows that the tasks of one process share."""
    return Windows(bpe, pieces)


def align_texts(docs: DataFrame, bpe: str, pieces: str, block_bytes: int = 32 << 20, most_windows: int = 250_000) -> DataFrame:
    """The rows of ``docs(doc_id, text)`` with their groups and linked pairs.

    ``pairs`` and ``times`` refer to the pairs that a block's last row, which is
    no document, lists as ``names`` with the documents that link them as
    ``holders``. A block ends after about ``block_bytes`` of text, or when
    its task knows over ``most_windows`` windows, which it then forgets.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, windows = (bpe_encoder(bpe, plain=True, capacity=KNOWN_PIECES), piece_encoder(pieces)), known_windows(bpe, pieces)
        names = [column.split()[0] for column in DOCUMENT.split(", ")]
        types = [pa.int64()] * 6 + [pa.string()] + [pa.binary()] * 4
        block, size, holders = TaskContext.get().partitionId() << 32, 0, np.zeros(0, np.int64)

        def finished() -> pa.RecordBatch:
            row = [block, *[None] * 8, np.fromiter(windows.pairs, np.int64, len(windows.pairs)).tobytes(), holders.tobytes()]
            return pa.record_batch([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)

        for chunk in text_chunks(batches, limit=1 << 20):
            texts = [" " + t if t else "" for t in chunk["text"].to_pylist()]
            ids = [encoder.encode(texts) for encoder in encoders]
            data = [t.encode() for t in texts]
            # A text that either vocabulary cannot give back has no tokens.
            whole = np.logical_and(*[v.give_back(i, data) for v, i in zip(windows.vocabularies, ids, strict=True)])
            ids = [[x if ok else x[:0] for x, ok in zip(i, whole, strict=True)] for i in ids]
            rows = aligned_rows(ids, [text if ok else b"" for text, ok in zip(data, whole, strict=True)], windows)
            linked = np.concatenate([np.frombuffer(r[5], "<u4") for r in rows])
            holders = np.pad(holders, (0, len(windows.pairs) - len(holders))) + np.bincount(linked, minlength=len(windows.pairs))
            columns = [[block] * len(rows), chunk["doc_id"], *zip(*rows, strict=True), [None] * len(rows), [None] * len(rows)]
            yield pa.record_batch([pa.array(c, t) if not isinstance(c, pa.Array) else c for c, t in zip(columns, types, strict=True)], names=names)
            size += sum(map(len, data))
            if size >= block_bytes or len(windows.groups) > most_windows:
                yield finished()
                block, size, holders = block + 1, 0, np.zeros(0, np.int64)
                if len(windows.groups) > most_windows:
                    windows.clear()
        yield finished()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, DOCUMENT)


def aligned_rows(ids: list[list[np.ndarray]], data: list[bytes], windows: Windows) -> list[tuple]:
    """``(n_a, n_b, n_groups, n_links, groups, pairs, times)`` of each text."""
    text, bounds = text_bytes(pa.array(data, pa.binary()))
    counts = [np.fromiter(map(len, i), np.int64, len(i)) for i in ids]
    joined = [np.concatenate(i).astype("<u4") for i in ids]
    ends = [np.cumsum(v.sizes[i]) for v, i in zip(windows.vocabularies, joined, strict=True)]
    is_end = np.zeros((2, len(text) + 1), bool)
    for flags, e in zip(is_end, ends, strict=True):
        flags[e] = True
    shared = is_end[0] & is_end[1]
    # A window ends where a space or another text follows.
    cut = shared.copy()
    cut[: len(text)] &= text == 32
    cut[bounds[1:]] = shared[bounds[1:]]
    cuts = np.flatnonzero(cut)
    found = windows.number_all(joined, [np.searchsorted(e, cuts) + 1 for e in ends]) if len(cuts) else cuts
    last = np.searchsorted(cuts, bounds[1:], side="right")
    groups = np.cumsum(shared)[bounds]
    of, pair, times = windows.per_document(found, np.repeat(np.arange(len(data)), np.diff(last, prepend=0)))
    n_links = np.zeros(len(data), np.int64)
    np.add.at(n_links, of, times)
    edges = np.searchsorted(of, np.arange(len(data) + 1)).tolist()
    pair, times, found, text_of = pair.astype("<u4"), times.astype("<i8"), found.tolist(), windows.groups.__getitem__
    return [
        (n_a, n_b, n_groups, n, ";".join(map(text_of, found[w:v])), pair[s:e].tobytes(), times[s:e].tobytes())
        for n_a, n_b, n_groups, n, w, v, s, e in zip(*(c.tolist() for c in counts), np.diff(groups).tolist(), n_links.tolist(), [0, *last[:-1].tolist()], last.tolist(), edges, edges[1:])
    ]


def aligned_tokens(docs: DataFrame, bpe: str, pieces: str, groups: Column | None = None) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of
    each row of ``docs(doc_id, text)``: how the tokens of the BPE file ``bpe``
    (A) and of the SentencePiece model ``pieces`` (B) line up in a space and the
    text.

    A link is an A and a B token in one group. A pair of ids counts the rows
    that link it; ``count_sum`` adds up the counts of a text's links, ``n_best``
    counts those whose pair has the highest count of its A id. ``groups`` lists
    the ids as ``a1,a2|b1;a3|b2``. An expression over that column takes its
    place in the result, such as a digest, which is far smaller. Null and empty
    texts, and those that the ids do not give back, have no tokens and no groups.
    """
    kept = (F.col("groups") if groups is None else groups).alias("groups")
    columns = [c.split()[0] for c in DOCUMENT.split(", ")]
    rows = staged(align_texts(docs, bpe, pieces).select(*[kept if c == "groups" else F.col(c) for c in columns]), "aligned-texts")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, holders in zip(*(batch[c].to_pylist() for c in ("block", "names", "holders")), strict=True):
                n = np.frombuffer(holders, np.int64)
                place = np.flatnonzero(n)
                columns = [np.full(len(place), block), place, np.frombuffer(names, np.int64)[place], n[place]]
                yield pa.record_batch([pa.array(c) for c in columns], names=["block", "place", "pair", "n"])

    per_block = rows.filter("names is not null").select("block", "names", "holders").mapInArrow(listed, "block bigint, place bigint, pair bigint, n bigint")
    counts = staged(per_block.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts").withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    judged = counts.join(highest, "a").select("pair", F.col("n").alias("count"), (F.col("n") == F.col("highest")).alias("is_best"))
    back = per_block.join(judged, "pair").select("block", "place", "count", "is_best")

    def sum_up(documents: pa.Table, listed: pa.Table) -> pa.Table:
        place = listed["place"].to_numpy()
        count, is_best = np.zeros((2, int(place.max(initial=-1)) + 1), np.int64)
        count[place], is_best[place] = listed["count"].to_numpy(), listed["is_best"].to_numpy()
        sums = []
        for pairs, times in zip(documents["pairs"].to_pylist(), documents["times"].to_pylist(), strict=True):
            at, n = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<i8")
            sums.append((int(is_best[at] @ n), int(count[at] @ n)))
        best, total = zip(*sums, strict=True) if sums else ((), ())
        out = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return out.append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64())).append_column("groups", documents["groups"])

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    documents = rows.filter("names is null").drop("names", "holders")
    return documents.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(sum_up, schema)


def alignment_digests(spark: SparkSession, root: str) -> DataFrame:
    """How two public vocabularies line up in every document, the groups as a digest."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = aligned_tokens(table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"), digest)
    return found.withColumnRenamed("groups", "groups_sha256")
