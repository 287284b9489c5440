"""The stages of the corpus pipeline on made-up odd rows and on no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from presswatch.llm.tables import stored


@pytest.fixture(scope="module")
def packed(spark, odd_docs, small_dir):
    """The odd rows, with columns that operators use too, after each stage."""
    docs = odd_docs.withColumn("mix_order", F.lit("mine")).withColumn("n_chars", F.char_length("text"))
    found = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stored(stage(spark, docs, small_dir), name)
    return found


def test_stages_keep_the_columns(packed):
    *stages, last = [name for name, _ in corpus_pipeline.STAGES]
    for name in stages:
        assert packed[name].columns == packed[""].columns
    given = {(r.doc_id, r.source, r.copy, r.mix_order) for r in packed[""].collect()}
    mixed = packed["mixing"].collect()
    assert {(r.doc_id, r.source, r.copy, r.mix_order) for r in mixed} <= given
    assert packed[last].where("offset = 0").count() == packed[last].agg(F.max("sequence_id")).first()[0] + 1


def test_stages_take_effect(packed):
    near = packed["near_duplicates"]
    assert near.where("doc_id = 1").count() <= 1
    assert "ann@mail.example.com" not in "".join(r.text or "" for r in packed["personal_data"].collect())
    assert {r.doc_id for r in packed["mixing"].collect()} == {r.doc_id for r in packed["personal_data"].collect()}


def test_without_documents(spark, no_docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small_dir).count() == 0
