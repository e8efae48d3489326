import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.packing import PIECES, best_fit, pack, pack_documents
from recordflow.llm.token_files import read_token_files, write_token_files
from recordflow.llm.vocabulary import STRETCH, PieceCache, bpe_encoder, cut_stretches, vocabulary_path
from recordflow.llm.wavelet import WaveletMatrix
from tests.llm.corpus import documents, texts

ODD = ["a  b\x1cc   x\x85\n\n d", "  lead", " trail  ", "İstanbul ΣΑΣ. don't, WE'LL éa. ...", ".", " .", "1,000.5, x.,", "e ́ a", "　　a"]


def encoder(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    whole = encoder(name)
    given = [*ODD, *(t or "" for t in texts().values())]
    assert [ids.tolist() for ids in bpe_encoder(vocabulary_path(name)).encode(given)] == [whole(t) for t in given]


def test_texts_are_cut_in_bulk_as_the_pattern_cuts_them():
    pick = random.Random(4)
    odd = ["".join(pick.choices("ab.,é \n\t\x1c\x85\xa0\u2003\u2019\u3000", k=pick.randrange(12))) for _ in range(2000)]
    given = [*ODD, *odd, *(t or "" for t in texts().values())]
    stretches, bounds = cut_stretches(given, marks=False)
    found = stretches.dictionary_decode().to_pylist()
    assert [found[a:b] for a, b in pairwise(bounds.tolist())] == [STRETCH.findall(t) for t in given]
    whole = encoder("byte_bpe_50k.json")
    assert [ids.tolist() for ids in bpe_encoder(vocabulary_path("byte_bpe_50k.json")).encode(odd)] == [whole(t) for t in odd]
    assert [ids.tolist() for ids in bpe_encoder(vocabulary_path("byte_bpe_50k.json")).encode([""])] == [[]]
    assert bpe_encoder(vocabulary_path("byte_bpe_50k.json")).encode([]) == []


def test_a_repeated_word_is_looked_up_once():
    asked = []

    class Known(dict):
        def __getitem__(self, piece):
            asked.append(piece)
            return super().__getitem__(piece)

    cache = PieceCache(lambda pieces: [[len(p)] for p in pieces], STRETCH)
    cache.known = Known()
    assert [ids.tolist() for ids in cache.encode(["a bc" + " bc" * 1000, " bc"])] == [[1] + [3] * 1001, [3]]
    assert sorted(asked) == [" bc", "a"]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_like_a_list(size):
    ids = np.random.default_rng(size).integers(0, 700, size)
    matrix = WaveletMatrix.build(ids)
    assert matrix.tokens().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, size, 97)] == ids[::97].tolist()
    for token in {*ids[:5].tolist(), 699, 5000}:
        places = np.flatnonzero(ids == token).tolist()
        assert [matrix.find(token, k) for k in range(matrix.count(token))] == places
        assert matrix.count(token, size // 3, size // 2) == sum(size // 3 <= p < size // 2 for p in places)


def test_token_files_read_back_in_document_order(spark, tmp_path):
    docs, ids_of, start = documents(spark), encoder("byte_bpe_50k.json"), 0
    write_token_files(docs, str(tmp_path / "tokens"), vocabulary_path("byte_bpe_50k.json"), end_id=2, shard_tokens=500)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = np.array([*ids_of(text), 2], "<u4")
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not got


def test_packed_sequences_hold_every_piece_once(spark):
    docs, ids_of = documents(spark), encoder("word_bpe_49k.json")
    expected = []
    for doc_id, text in ((r.doc_id, r.text) for r in docs.collect()):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected += [(doc_id, p, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256])) for p, s in enumerate(range(0, len(ids), 256))]
    rows = pack_documents(docs, vocabulary_path("word_bpe_49k.json"), length=256).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(e[3] for e in expected) // 256) + 1
    assert pack_documents(documents(spark, []), vocabulary_path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("shortest", [1, 129])
def test_merging_stays_small_and_leaves_no_two_sequences_that_fit_together(spark, shortest):
    lengths = np.random.default_rng(shortest).choice([*range(shortest, shortest + 3), 200, 230, 250], 6000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], PIECES)
    rows = pack(pieces, 256, fan_in=3, items_per_task=500).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    sizes, merged = Counter(), Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    for sequence in sizes:
        merged[sequence >> 28] += 1  # the level and the task that made it
    assert max(sizes.values()) <= 256 < sum(sorted(sizes.values())[:2])
    assert max(merged.values()) <= 700


def test_best_fit_prefers_the_fullest_bin():
    lengths = np.array([6, 4, 7, 3, 5, 5, 10])
    assert sorted(sorted(lengths[b].tolist()) for b in best_fit(lengths, 10)) == [[3, 7], [4, 6], [5, 5], [10]]
