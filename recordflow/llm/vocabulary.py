"""Token ids of whole texts from public vocabularies.

A BPE vocabulary treats the stretches between white space independently, and
most of them repeat. So each task encodes every distinct stretch once and
joins the results, which gives the ids of encoding the text as a whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

#: All characters that Unicode counts as white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space belongs to the stretch that follows it.
STRETCH = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
WORDS = re.compile(f"[^{SPACES}]+")
#: White space of more than one byte in UTF-8.
LONG_SPACES = [c.encode() for c in map(chr, range(128, 0x3001)) if re.match(f"[{SPACES}]", c)]


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: A mark after a letter is a token of its own in BPE vocabularies.
MARKS = ".,"


def cut_stretches(texts: list[str], marks: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """What ``STRETCH`` finds in the texts, one after another, and how many
    pieces lie before each text and before the end. With ``marks``, one that
    ends a stretch after a letter of ASCII is a piece of its own."""
    joined = pa.array(texts, pa.large_string())
    _, offsets, buffer = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = buffer.to_pybytes()[: offsets[-1]] if buffer else b""
    letters = np.frombuffer(data, np.uint8)
    space = (letters == ord(" ")) | (letters - np.uint8(9) < 5)
    if found := [s for s in LONG_SPACES if s in data]:
        for place in re.finditer(b"|".join(found), data):
            space[place.start() : place.end()] = True
    first = np.append(space, True)
    first[1:-1] &= ~space[:-1]
    first[offsets] = True
    if marks:
        mark = (letters == ord(".")) | (letters == ord(","))
        first[1:-1] |= mark[1:] & ((letters[:-1] | 32) - np.uint8(97) < 26) & first[2:]
    starts = np.flatnonzero(first)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pieces.dictionary_encode(), np.searchsorted(starts, offsets)


class PieceCache:
    """Encodes texts by way of their distinct pieces.

    ``encode_pieces`` turns a list of strings into lists of ids. With ``marks``,
    a full stop or comma after a letter is encoded apart. At most ``capacity``
    pieces are kept, none longer than ``longest`` characters. A full cache drops
    those that occurred in one call only: most pieces of a corpus never return.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[Sequence[int]]], pattern: re.Pattern, marks: bool = False, capacity: int = 1_000_000, longest: int = 64):
        self.encode_pieces, self.pattern, self.marks, self.capacity, self.longest = encode_pieces, pattern, marks, capacity, longest
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()

    def _fill(self, pieces: set[str]) -> list[str]:
        """Encode what is missing; returns the pieces too long to keep."""
        missing = pieces.difference(self.known)
        if len(self.known) > self.capacity // 2:
            self.again |= pieces - missing
        if len(self.known) + len(missing) > self.capacity:
            self.again = self.again & pieces if len(self.again) > self.capacity // 2 else self.again
            self.known = {p: self.known[p] for p in self.again if p in self.known}
            missing = pieces.difference(self.known)
        ended = {p for p in missing if p[-1] in MARKS and p[-2:-1].isalpha()} if self.marks else set()
        whole = list((missing - ended).union({p[:-1] for p in ended}, MARKS if ended else ()).difference(self.known))
        for start in range(0, len(whole), 16384):
            part = whole[start : start + 16384]
            self.known.update(zip(part, [ids if isinstance(ids, bytes) else array("I", ids).tobytes() for ids in self.encode_pieces(part)], strict=True))
        for piece in ended:
            self.known[piece] = self.known[piece[:-1]] + self.known[piece[-1]]
        return [p for p in {*whole, *ended} if len(p) > self.longest]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        if self.pattern is not STRETCH:
            return self.encode_pieces_of([self.pattern.findall(t) for t in texts])
        stretches, bounds = cut_stretches(texts, self.marks)
        which, distinct = stretches.indices.to_numpy(), stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._look_up(set(distinct), [distinct])[0]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        begins, counts = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], counts)]
        return [ids[start:stop] for start, stop in pairwise(ends[bounds].tolist())]

    def encode_pieces_of(self, found: list[list[str]]) -> list[np.ndarray]:
        """Ids of texts that are already cut into pieces."""
        known = self._look_up(set(chain.from_iterable(found)), found)
        return [np.frombuffer(b"".join(ids), "<u4") for ids in known]

    def _look_up(self, pieces: set[str], found: list[list[str]]) -> list[list[bytes]]:
        long = self._fill(pieces)
        ids = [list(map(self.known.__getitem__, f)) for f in found]
        for piece in long:
            del self.known[piece]
        return ids


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones of Latin-1 as
    they are, the others as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class ByteSpelling(dict):
    """How a byte-level vocabulary writes each character, found when needed."""

    def __init__(self) -> None:
        self.letters = byte_letters()

    def __missing__(self, character: str) -> str:
        written = self[character] = character.encode().decode("latin-1").translate(self.letters)
        return written


@lru_cache(maxsize=1)
def bpe_encoder(path: str, plain: bool = False, capacity: int = 1_000_000) -> PieceCache:
    """Encoder for a byte-level BPE file of the ``tokenizers`` library whose
    splits never join a non-space character with white space after it. A special
    token's string in a text gives that token, as in the library, unless
    ``plain`` makes it ordinary text. Tasks in one process share the encoder."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    model, normalizer, written = tokenizer.model, tokenizer.normalizer, ByteSpelling().__getitem__
    sizes = np.fromiter((len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())), np.int64)

    def encode_joined(pieces: list[str]) -> list[bytes]:
        """Ids of pieces that start with a space, which keep them in one text.
        A token has a letter per byte, so its length tells where a piece ends."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(p.encode()) for p in pieces], dtype=np.int64)
        stops = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def encode(pieces: list[str]) -> list[Sequence[int]]:
        """With a normalizer, words of letters alone are never split and go
        straight to the merges. What neither way takes is encoded by itself."""
        done: dict[str, Sequence[int]] = {}
        if normalizer:
            for piece, text in zip(pieces, normalizer.normalize_str(" ".join(pieces)).split(" "), strict=True):
                if text.isalpha():
                    done[piece] = [t.id for t in model.tokenize(text if text.isascii() else "".join(map(written, text)))]
        else:
            after_space = [p for p in pieces if p[0] == " " and not p[-1].isspace()]
            done.update(zip(after_space, encode_joined(after_space), strict=True))
        rest = [p for p in pieces if p not in done]
        done.update(zip(rest, (e.ids for e in tokenizer.encode_batch(rest, add_special_tokens=False)), strict=True))
        return [done[p] for p in pieces]

    return PieceCache(encode, WORDS if normalizer else STRETCH, marks=True, capacity=capacity)
