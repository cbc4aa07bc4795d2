"""Quality scores: calibration steps, held-out accuracy and odd labels, on texts made up for the test."""

import random

import numpy as np
import pytest

from tidewater.llm import quality


def made_up_documents(spark, folder, extra_rows=()):
    """Plain sentences (label 1) and runs of symbols or one repeated word (label 0), none of them real."""
    rng, docs, labels = random.Random(5), [], []
    for i in range(400):
        words = ["".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 120))]
        good = i % 3 > 0
        docs.append((i, " ".join(words) + "." if good else " ".join([words[0] + "!!"] * len(words)) if i % 2 else " $$ ".join(words)))
        labels.append((i, int(good)))
    spark.createDataFrame(docs + [(1000, None), (1001, ""), (None, "a b"), (3, docs[3][1])], "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels + list(extra_rows), "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_isotonic_rates_rise_and_keep_their_mean():
    values, hits, counts = np.array([0.1, 0.2, 0.3, 0.4]), np.array([1.0, 0.0, 3.0, 2.0]), np.array([2.0, 2.0, 4.0, 2.0])
    at, rate = quality.isotonic(values, hits, counts)
    assert np.allclose(at, [0.15, 0.3, 0.4]) and np.allclose(rate, [0.25, 0.75, 1.0])


def test_held_out_documents_are_told_apart(spark, tmp_path):
    made_up_documents(spark, tmp_path, [(7, None), (None, 1), (4, 1), (4, 1)])
    rows = quality.job_quality_score(spark, str(tmp_path)).collect()
    assert len(rows) == 404 and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(unseen) > 40
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen]) > 0.95


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (3, 0)], 0.0)])
def test_labels_of_one_kind_or_none(spark, tmp_path, labels, score):
    spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["score"] for r in quality.job_quality_score(spark, str(tmp_path)).collect()} == {score}


def test_statistics_do_not_depend_on_length():
    sentence = "the river runs past the old mill and the town sleeps. "
    short, long = (quality.statistics_of(sentence * n) for n in (200, 4000))
    assert np.abs(short - long)[:-1].max() < 0.02
    assert not quality.statistics_of(None).any() and not quality.statistics_of("").any()
