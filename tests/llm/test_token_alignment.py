import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from recordflow.llm.token_alignment import aligned_tokens, alignment_digests, bpe_bytes, piece_bytes, piece_encoder
from recordflow.llm.vocabulary import vocabulary_path
from tests.llm.corpus import documents, texts

ODD = ["a ", "\x01" * 40 + "zq" * 50 + "é" * 30, "  ", "\n", "a\n b\n\nc", " x", "x▁y", "日本語 <s> <|endoftext|> 🙂　é", "\x00 tab\tand\r\nlines ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa bbb"]


@pytest.fixture(scope="module")
def paths():
    return vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


def brute_force(rows, paths):
    """Groups, links and counts by definition, one byte offset at a time."""
    tokenizer, model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    sizes, aligned, held = (bpe_bytes(paths[0]), piece_bytes(paths[1])), [], Counter()
    for doc_id, text in rows:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        written = [b"".join(size[i] for i in ids) for size, ids in zip(sizes, (a, b), strict=True)]
        if not text or written != [(" " + text).encode()] * 2:
            a, b = [], []
        ends = []
        for size, ids in zip(sizes, (a, b), strict=True):
            at, own = 0, {}
            for n, i in enumerate(ids):
                at += len(size[i])
                own[at] = n + 1
            ends.append(own)
        groups, i, k = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((a[i : ends[0][end]], b[k : ends[1][end]]))
            i, k = ends[0][end], ends[1][end]
        links = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(links))
        aligned.append((doc_id, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)

    def listed(ids):
        return ",".join(map(str, ids))

    return [
        (i, a, b, len(g), len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), ";".join(f"{listed(x)}|{listed(y)}" for x, y in g))
        for i, a, b, g, links in aligned
    ]


def test_pieces_give_the_ids_of_whole_texts(paths):
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    given = [t for t in [*ODD, *texts().values()] if t]
    assert [ids.tolist() for ids in piece_encoder(paths[1]).encode([" " + t for t in given])] == model.encode(given)


def test_alignments_equal_brute_force(spark, paths):
    rows = [*texts().items(), *((100 + i, t) for i, t in enumerate(ODD)), (5, texts()[5]), (300, texts()[9][:2000])]
    got = aligned_tokens(documents(spark, rows).repartition(3), *paths)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, paths))
    assert aligned_tokens(documents(spark, []), *paths).count() == 0


def test_digests_of_a_stored_corpus(spark, paths, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents(spark).collect()]
    got = alignment_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in brute_force(rows, paths)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
