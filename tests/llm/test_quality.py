"""The quality classifier on documents it has not seen."""

import numpy as np

from presswatch.llm import quality
from presswatch.llm.queries import run_quality


def auc(scores, good):
    ranks = np.argsort(np.argsort(scores))
    n = good.sum()
    return (ranks[good].sum() - n * (n - 1) / 2) / n / (~good).sum()


def test_held_out_documents_are_told_apart(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = run_quality(spark, tables_dir).where("held_out").join(labels, "doc_id").toPandas()
    good = rows.quality.to_numpy() == 1
    assert auc(rows.score.to_numpy(), good) > 0.98
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert ((rows.score >= 0.3) == (rows.predicted == 1)).all()


def test_the_cut_rests_on_all_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.train_quality(docs, labels, sample=60)
    scores = sorted(r[0] for r in docs.select(quality.quality_score(model)).collect())
    bad = labels.where("quality = 0").count() / labels.count()
    assert abs(scores[int(bad * len(scores))] - model.threshold) < 1e-5


def test_odd_rows_get_a_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (None, 1), (4, None), (99, 0)], "doc_id long, quality int"
    )
    model = quality.train_quality(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(quality.quality_score(model)).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert no_docs.select(quality.quality_score(model)).count() == 0
    flat = quality.train_quality(no_docs, labels)
    assert odd_docs.where(quality.quality_score(flat) >= 0.3).count() == 12


def test_all_bad_labels_reject_everything():
    model = quality.fit_preferences(np.zeros((3, len(quality.features("")))), np.zeros(3, bool))
    assert model.score(np.array([quality.features("any text")]))[0] < 0.3
