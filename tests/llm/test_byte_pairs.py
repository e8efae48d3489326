import base64
import hashlib
import random
import sys

import pytest
import tiktoken

from recordflow.llm.byte_pairs import SPLIT, ByteMerges, decode_ids, encode_texts, rank_encoder, round_trip_digests
from recordflow.llm.vocabulary import vocabulary_path
from tests.llm.corpus import documents, texts

RANKS = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    with open(vocabulary_path(RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_for_odd_texts(library):
    pick = random.Random(5)
    letters = "ab ein\n\t  '.,sdtr123é日🙂　\x85\x1c"
    made_up = ["".join(pick.choices(letters, k=pick.randrange(1, 90))) for _ in range(3000)]
    long = ["x" * 5000, "ab" * 400, " " * 300 + "a", "the" * 200 + " end", "é日" * 90, "\n" * 129, "=" * 128, "=" * 129]
    given = [*made_up, *long, *(t or "" for t in texts().values())]
    assert [ids.tolist() for ids in rank_encoder(vocabulary_path(RANKS)).encode(given)] == [library.encode_ordinary(t) for t in given]


def test_characters_are_split_as_in_the_library(library):
    points = [c for c in map(chr, range(sys.maxunicode + 1)) if c < "\u3100" or c.isspace() or (c.isnumeric() and c > "\uffff")]
    given = ["".join(f"a{c}1{c}!{c} {c}  {c}a" for c in points[i : i + 64]) for i in range(0, len(points), 64)]
    found = rank_encoder(vocabulary_path(RANKS)).encode(given)
    assert [i for i, (ids, text) in enumerate(zip(found, given, strict=True)) if ids.tolist() != library.encode_ordinary(text)] == []


def test_the_heap_merges_like_the_matrix():
    merges, pick = ByteMerges(vocabulary_path(RANKS)), random.Random(6)
    pieces = ["".join(pick.choices("aeinrst", k=pick.randrange(2, 60))).encode() for _ in range(500)]
    assert merges.merge_rows(pieces) == [merges.merge_long(p) for p in pieces]


def test_tables_come_back_from_their_ids(spark, library):
    docs, ranks = documents(spark), vocabulary_path(RANKS)
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    expected = sorted((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in rows) == expected
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_digests_of_a_stored_corpus(spark, library, tmp_path):
    no_id = spark.createDataFrame([(None, "no id")], "doc_id long, text string")
    documents(spark).unionByName(no_id, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    got = round_trip_digests(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    found = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    for doc_id, text in [*texts().items(), (None, "no id")]:
        ids = library.encode_ordinary(text or "")
        written = " ".join(map(str, ids)).encode(), (text or "").encode()
        assert found[doc_id] == (len(ids), *(hashlib.sha256(x).hexdigest() for x in written))
