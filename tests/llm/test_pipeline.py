"""Each pipeline stage on made-up documents with missing, shared and repeated ids."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from starloom.llm.repeated_passages import repeats_report
from starloom.llm.shingle_join import near_duplicates
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts: list[tuple]):
    rows = [(doc_id, text, "xx", "made up", len(text or "")) for doc_id, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _kept(frame) -> Counter:
    assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r.doc_id, r.text) for r in frame.collect())


GOOD = [(None, prose(1, 90)), (None, prose(2, 90)), (5, prose(3, 90)), (5, prose(4, 90)), (6, prose(5, 90)), (6, prose(5, 90))]


def test_quality_keeps_good_texts_whatever_their_ids(spark):
    junk = [(None, "#$% " * 80), (5, "word " * 100), (7, None), (8, ""), (None, "too short")]
    kept = pipeline.keep_good_texts(spark, _docs(spark, GOOD * 4 + junk), "")
    assert _kept(kept) == Counter(GOOD * 4)


def test_one_of_each_class_stays(spark):
    near = GOOD[0][1].replace(" ", " new ", 1)
    rows = [*GOOD, (9, near), (None, GOOD[2][1]), (None, GOOD[2][1])]
    kept = _kept(pipeline.keep_one_of_each_class(spark, _docs(spark, rows), ""))
    assert set(kept.values()) == {1}
    texts = Counter({near: GOOD[0][1]}.get(text, text) for _, text in kept.elements())
    assert texts == Counter({text: 1 for _, text in GOOD})


def test_repeated_passages_are_cut_everywhere(spark):
    shared = prose(50, 80)
    assert len(shared.encode()) > 200
    rows = [(None, prose(6, 40) + shared), (5, prose(7, 40) + shared), (5, prose(8, 40)), (1, shared), (None, prose(9, 60))]
    kept = _kept(pipeline.remove_repeated_passages(spark, _docs(spark, rows), ""))
    assert sum(kept.values()) == 4
    assert not any(shared[5:-5] in text for _, text in kept)
    assert {(5, prose(8, 40)), (None, prose(9, 60))} <= set(kept)


def test_benchmark_passages_drop_only_their_documents(spark, tmp_path):
    item = prose(70, 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*GOOD, (None, prose(71, 30) + " " + item), (5, item)]
    assert _kept(pipeline.drop_benchmark_passages(spark, _docs(spark, rows), str(tmp_path))) == Counter(GOOD)


def test_packing_takes_every_document(spark):
    packed = pipeline.pack_sequences(spark, _docs(spark, [*GOOD, (None, None)]), "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter([d for d, _ in GOOD] + [None])


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_no_documents(spark, tmp_path, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_rows_without_ids_count_in_classes_and_passages(spark):
    same, alone = prose(80, 90), prose(81, 90)
    frame = _docs(spark, [(None, same), (None, same), (None, alone), (3, same + " more"), (None, None)])
    found = near_duplicates(frame).collect()
    classes = Counter(r.class_id for r in found)
    assert classes[3] == 3 and len(classes) == 3
    assert sum(r.n_copies == 2 for r in found) == 2
    report = repeats_report(frame).collect()
    size = len(same.encode())
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in report) == {
        (None, size, size): 2, (None, len(alone.encode()), 0): 1, (3, size + 5, size): 1, (None, 0, 0): 1
    }
