from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import COLUMNS, STAGES, drop_seen_lines, keep_one_of_each, keep_prose, mix_sources, run
from tests.llm.corpus import documents, prose


def test_different_texts_stay_whatever_their_ids(spark):
    a, b, c, d, e = (prose(i, 80) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, d), (9, e), (None, e)]
    kept = keep_one_of_each(spark, documents(spark, [(i or 0, t) for i, t in rows]).replace(0, None, "doc_id"), "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (None, b), (7, c), (7, d), (9, e)}
    assert kept.count() == 5


def stored(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")


def sentences(seed: int, n: int = 90) -> str:
    """Made-up prose whose tokens look ordinary."""
    return prose(seed, n).replace("3", "").replace("1", ", ")


def test_rejected_documents_go_and_prose_stays(spark):
    rows = [*((i, sentences(i)) for i in range(150)), (200, None), (201, ""), (202, "too short"), (203, "same again " * 50)]
    kept = keep_prose(spark, documents(spark, rows), "")
    assert kept.columns == COLUMNS
    found = {r.doc_id: r.text for r in kept.collect()}
    assert not found.keys() & {200, 201, 202, 203}
    assert len(found) >= 145 and all(found[i] == dict(rows)[i] for i in found)


def test_seen_lines_go_and_sizes_follow(spark):
    rows = [(1, "a line in both\nonly here, first"), (2, "A line in both \nonly here, second"), (3, None)]
    got = drop_seen_lines(spark, documents(spark, rows), "").collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in got} == {(1, rows[0][1], 31), (2, "only here, second", 17), (3, "", 0)}


def test_the_mix_repeats_whole_documents_up_to_its_targets(spark):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(400)])
    words = Counter({r.source: r.n * 20 for r in docs.groupBy("source").agg(F.count("*").alias("n")).collect()})
    mixed = mix_sources(spark, docs, "")
    assert mixed.columns == COLUMNS
    times, taken = Counter(), Counter()
    for r in mixed.collect():
        assert r.text == prose(r.doc_id, 20)
        times[r.doc_id] += 1
        taken[r.source] += 20
    weights = dict(zip(sorted(words, key=lambda s: (s is None, s)), [1, 2, 3, 1, 2], strict=True))
    # No source here reaches three times its size, so each gets its plain share.
    assert max(times.values()) <= 3
    assert all(abs(taken[s] - sum(words.values()) * w / sum(weights.values())) <= 20 for s, w in weights.items())


def test_all_stages_follow_each_other(spark, tmp_path):
    line = "this very line stands in many of the documents"
    rows = [(i, f"{sentences(i)}\n{line}") for i in range(160)]
    rows += [(300, rows[7][1]), (301, "too short"), (302, None)]
    stored(spark, tmp_path, rows)
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {*range(160), 300}
    # All lines of the copy stand in an earlier document: only its end mark is left.
    assert {r.length for r in packed if r.doc_id == 300} <= {1}
    assert len({r.doc_id for r in packed}) >= 80
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert [name for name, _ in STAGES] == ["quality rules", "line dedup", "near-duplicates", "mixing", "packing"]


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_path):
    stored(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0
