"""Each stage of the pipeline over odd rows, repeated rows, an empty table and clashing columns."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the first text is a near copy of the second, the last row repeats the one before."""
    body = " ".join(f"word{i}" for i in range(80))
    texts = [(1, body), (2, body + " more"), (3, None), (4, ""), (5, "write to someone@example.org today"), (6, "12 34"), (7, "plain words"), (7, "plain words")]
    rows = [(i, t, "en", None if i == 5 else "web", len(t or ""), "kept", 9, "x") for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, personal_data string, kind int, component_id string")


KEPT = {
    "language": [1, 2, 5, 7, 7],
    "near_duplicates": [1, 3, 4, 5, 6, 7, 7],
    "decontamination": [1, 2, 3, 4, 5, 6, 7, 7],
    "personal_data": [1, 2, 3, 4, 5, 6, 7, 7],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_of_odd_documents(spark, docs, small_dir, name, stage):
    found = stage(spark, docs, small_dir)
    assert stage(spark, docs.filter("false"), small_dir).count() == 0
    if name == "packing":
        assert sorted(p.doc_id for r in found.collect() for p in r.pieces) == [1, 2, 5, 6, 7, 7]
        return
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == KEPT[name]
    assert all(r.personal_data == "kept" and r.kind == 9 for r in rows)
    if name == "personal_data":
        assert {r.text for r in rows if r.doc_id == 5} == {"write to <EMAIL> today"}
