"""Test GRU gradients and language identification accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries
from cabstand.llm.gru import ByteGru, extract_padded_windows
from cabstand.llm.language_id import LanguageIdentifier
from cabstand.llm.sampling import collect_sample
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table

OTHER_SYLLABLES = "xyz qué wü zh yx ög".split()


@pytest.fixture
def network() -> ByteGru:
    initial = ByteGru.initial(4, 3, np.random.default_rng(0))
    return ByteGru(*(5 * weights.astype(np.float64) for weights in initial))


@pytest.fixture
def windows() -> np.ndarray:
    return extract_padded_windows(
        np.frombuffer(b"abcabbacb", np.uint8), np.array([0, 6]), np.array([6, 3])
    )


def test_backpropagation_matches_finite_differences(network, windows):
    labels = np.array([2, 0])

    def compute_loss() -> float:
        target_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(target_probs[target_probs > 0]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        direction = np.random.default_rng(1).normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_gru_ignores_padding_and_is_bidirectional(network, windows):
    probs = network.probabilities(windows)
    assert probs[:3, :, 1] == pytest.approx(
        network.probabilities(windows[:3, 1:])[:, :, 0]
    )
    windows[2, 0] = ord("z")
    deltas = np.abs(network.probabilities(windows) - probs)[:, :, 0].sum(axis=1)
    assert np.all(deltas > 1e-9)


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id", "IF(id < 300, 'rare', 'common') AS kind")
    first, second = (
        collect_sample(
            df.repartition(num_partitions), 100, F.col("id"), "kind", id=F.col("id")
        )
        for num_partitions in (1, 4)
    )
    assert first == second and len(first) == 100
    assert 30 < sum(row.id < 300 for row in first) < 70


def test_held_out_accuracy(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    true_labels = dict(zip(documents["doc_id"], documents["lang"]))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_prediction_uses_full_text_and_marks_edge_cases_undetermined(spark):
    rows = [(i, generate_prose(30, i)) for i in range(20)]
    rows += [(i, generate_prose(30, i, OTHER_SYLLABLES)) for i in range(20, 40)]
    lang = F.expr(
        "CASE WHEN doc_id IN (1001, 1002) OR doc_id BETWEEN 0 AND 19 THEN 'aa' END"
    )
    lang = F.when(F.col("doc_id").between(20, 39), "zz").otherwise(lang)
    model = LanguageIdentifier.fit(
        table(spark, rows + EDGE_CASE_ROWS).withColumn("lang", lang), steps=30
    )
    mixed_text = (
        generate_prose(2_000, 50) + " " + generate_prose(6_000, 51, OTHER_SYLLABLES)
    )
    predictions_df = table(spark, [(1, mixed_text), *EDGE_CASE_ROWS]).select(
        "doc_id", model.predict("text")
    )
    result = {
        doc_id: tuple(prediction) for doc_id, prediction in predictions_df.collect()
    }
    assert (
        result[1][0] == "zz" and 0.6 < result[1][1] < 0.85 and result[1007][0] == "aa"
    )
    assert {result[doc_id] for doc_id in (1001, 1002, 1003, 1006, 1009)} == {("und", 0)}


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(table(spark, []).withColumn("lang", F.lit("aa")))
    assert to_multiset(table(spark, [(1, "words")]).select(model.predict("text"))) == {
        (("und", 0),): 1
    }
