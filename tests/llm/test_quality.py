"""Test the linear-chain CRF against brute force, and the two quality filters built on it."""

import zlib
from itertools import pairwise, product

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from cabstand.llm import queries, sql
from cabstand.llm.crf import UNLABELLED, LinearChainCrf
from cabstand.llm.quality_classifier import QualityClassifier
from cabstand.llm.quality_rules import QualityRules
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_prose, table, words


def generate_spam(seed: int) -> str:
    """Generate synthetic spam: a navigation menu, all-caps text or symbol-heavy text."""
    styles = (" | ".join, lambda line: "!! ".join(line).upper(), "### ".join)
    return "\n".join(
        styles[seed % 3](words(15, 100 * seed + line)) for line in range(4)
    )


HIGH_QUALITY_ROWS = [(i, generate_prose(20 + 3 * i, i)) for i in range(60)]
LOW_QUALITY_ROWS = [(100 + i, generate_spam(i)) for i in range(30)]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def sql_counts(documents) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(sql.WORD_AND_LINE_COUNTS).fetchall()


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCrf(rng.normal(size=3), rng.normal(0, 2, (2, 2)))
    features = rng.normal(size=(14, 3))
    offsets = np.array([0, 0, 1, 8, 8, 10, 14])
    marginals = model.marginals(features, offsets)
    best_path = model.viterbi(features, offsets)
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product((0, 1), repeat=stop - start)))
        scores = paths @ (features[start:stop] @ model.weights)
        weights = np.exp(scores + model.moves[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        assert marginals[start:stop] == pytest.approx(weights @ paths / weights.sum())
        assert list(best_path[start:stop]) == list(paths[weights.argmax()])


def test_crf_learns_transitions_from_partially_labelled_data():
    rng = np.random.default_rng(0)
    true_labels = (rng.random(4_000) < 0.05).cumsum() % 2
    features = np.column_stack(
        [true_labels + rng.normal(0, 0.7, 4_000), np.ones(4_000)]
    )
    offsets = np.arange(0, 4_001, 40)
    partial_labels = np.where(rng.random(4_000) < 0.5, true_labels, UNLABELLED)
    decoded = LinearChainCrf.fit(features, partial_labels, offsets).viterbi(
        features, offsets
    )
    assert (
        np.mean(decoded == true_labels)
        > 0.9
        > 0.8
        > np.mean((features[:, 0] > 0.5) == true_labels)
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    label_columns = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_classifier_weights_lines_by_length_and_handles_edge_cases(spark):
    labels = [(i, 1) for i, _ in HIGH_QUALITY_ROWS] + [
        (i, 0) for i, _ in LOW_QUALITY_ROWS
    ]
    labels += [
        (None, 1),
        (1004, None),
        (1001, 1),
        (100, 1),
        (1005, 1),
        (7_777, 0),
        (1006, 5),
    ]
    classifier = QualityClassifier.fit(
        table(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
    )
    mixed_rows = [
        (1, generate_prose(500, 70) + "\n" + generate_spam(50)),
        (2, generate_prose(12, 71) + "\n" + generate_spam(51)),
    ]
    docs_df = table(spark, mixed_rows + EDGE_CASE_ROWS)
    scores = docs_df.select("doc_id", classifier.score("text")).collect()
    assert len(scores) == len(mixed_rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert 0.7 < dict(scores)[1] < 0.95 and dict(scores)[2] < 0.3
    assert [
        dict(scores)[blank_doc_id] for blank_doc_id in (1001, 1002, 1003, 1009)
    ] == [0] * 4
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (i,) for i, score in scores if score >= 0.3
    )


def test_classifier_without_labels_or_documents(spark):
    docs_df = table(spark, HIGH_QUALITY_ROWS[:3])
    untrained_model = QualityClassifier.fit(docs_df, make_labels_df(spark, []))
    assert to_multiset(docs_df.select(untrained_model.score("text"))) == {(0.5,): 3}
    empty_df = table(spark, [])
    assert (
        QualityClassifier.fit(empty_df, make_labels_df(spark, [(1, 1)]))
        .keep_good(empty_df)
        .count()
        == 0
    )


def test_rule_counts_match_sql_and_filter_agrees_with_labels(spark, sample_dir):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    assert to_multiset(row[:7] for row in rows) == to_multiset(sql_counts(documents))
    assert not any(row.kept for row in rows if row.base_failed)
    label_columns = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    for label in (0, 1):
        eligible_rows = [
            row
            for row in rows
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in eligible_rows]) >= 0.95


def test_rules_handle_edge_case_rows(spark):
    five_words = "a b c d e "
    boundary_cases = [
        (1, five_words * 2 + " ".join(map(str, range(40)))),
        (2, five_words * 2 + "x y"),
        (3, "x " * 6),
    ]
    rows = (
        HIGH_QUALITY_ROWS
        + LOW_QUALITY_ROWS
        + EDGE_CASE_ROWS
        + [(200 + i, text) for i, text in boundary_cases]
    )
    rows += [(210, "same\nsame \nsame\n \n \nsame")] * 2 + [
        (211, "a b c"),
        (212, "d e " + five_words),
    ]
    docs_df = table(spark, [*rows, (213, " ".join(words(300, 213)))])
    rules = QualityRules.fit(docs_df)
    verdict_col = rules.judge("text").alias("verdict")
    results_df = docs_df.select("doc_id", verdict_col).select("doc_id", "verdict.*")
    assert to_multiset(row[:7] for row in results_df.collect()) == to_multiset(
        sql_counts(docs_df.select("doc_id", "text").toArrow())
    )
    filtered_df = rules.keep_content(docs_df)
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    assert filtered_df.columns == docs_df.columns
    assert retained_ids >= {None, 213, 1005, 1007, *dict(HIGH_QUALITY_ROWS)}
    assert not retained_ids & {1001, 1008, *dict(LOW_QUALITY_ROWS)}
    assert (
        QualityRules.fit(table(spark, [])).keep_content(table(spark, [])).count() == 0
    )
