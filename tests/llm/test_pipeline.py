"""Every stage of the corpus pipeline on odd and empty tables."""

import pytest

import corpus_pipeline
from tests.llm.texts import documents, odd_documents, rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    leak = " ".join(f"bench{i}" for i in range(12))
    spark.createDataFrame([(1, leak), (2, None), (None, ""), (3, "tiny item")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, folder, name, stage):
    docs = odd_documents(spark)
    out = stage(spark, docs, folder)
    assert 0 < out.count() <= docs.count()
    assert sorted(out.columns) == sorted(docs.columns)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_take_effect(spark, folder):
    leak = " ".join(f"bench{i}" for i in range(12))
    plain = [" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue")]
    # A made-up address and number.
    own = rows([plain[0], plain[0] + " end", plain[1] + f" {leak} tail", plain[2] + " ask kim.lee@mail.example.com or +1 (415) 555-0100", "12345 ...", None])
    documents(spark, own).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found) == [1, 3, 4]
    assert found[3].text == plain[1] + "  tail" and found[3].n_chars == len(found[3].text)
    assert "kim.lee" not in found[4].text and "555-0100" not in found[4].text and found[4].text.startswith(plain[2])
