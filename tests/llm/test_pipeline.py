"""Test the pipeline end to end on a synthetic corpus with one case for each stage."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table, words
from tests.llm.token_ids import document_ids


def dataset(spark, data_dir, rows, labels: dict[int, int]) -> str:
    pq.write_table(table(spark, rows).toArrow(), data_dir / "documents.parquet")
    columns = {"doc_id": list(labels), "quality": list(labels.values())}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(pa.table(columns, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {i: generate_prose(120, i) for i in range(30)}
    # Synthetic spam that the classifier trains on and should reject.
    spam = {100 + i: "$$$ ".join(words(60, 100 + i)) for i in range(12)}
    passage = generate_prose(60, 300)
    stage_cases = {
        200: "Too short to keep.",
        201: "\n".join([generate_prose(24, 201)] * 5),
        202: clean[3],
        203: clean[4] + " Added.",
        204: f"{generate_prose(120, 204)}\n{passage}",
        205: f"{passage} {generate_prose(120, 205)}",
    }
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(list(spam)[:9], 0)
    rows = [*(clean | spam | stage_cases).items(), *EDGE_CASE_ROWS[:9]]
    packed = defaultdict(bytes)
    pieces_df = corpus_pipeline.run(spark, dataset(spark, tmp_path, rows, labels))
    for piece in pieces_df.orderBy("start").collect():
        packed[piece.doc_id, piece.doc_tokens] += piece.ids

    stripped = {
        204: generate_prose(120, 204) + "\n",
        205: " " + generate_prose(120, 205),
    }
    expected = [*(clean | stripped).items(), EDGE_CASE_ROWS[4], *EDGE_CASE_ROWS[7:9]]
    expected_ids = [
        (doc_id, document_ids("byte_bpe_50k.json", text)) for doc_id, text in expected
    ]
    assert packed == {(doc_id, len(ids)): ids.tobytes() for doc_id, ids in expected_ids}


def test_classifier_stage_filters_unseen_documents(spark, tmp_path):
    # Synthetic spam that the classifier trains on and should reject.
    spam = {100 + i: "$$$ ".join(words(60, 100 + i)) for i in range(9)}
    clean = {i: generate_prose(120, i) for i in range(20)}
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(spam, 0)
    data_dir = dataset(spark, tmp_path, (clean | spam).items(), labels)
    unseen_df = table(
        spark, [(1, "$$$ ".join(words(60, 500))), (100, generate_prose(120, 501))]
    )
    filtered_df = corpus_pipeline.filter_by_classifier(spark, unseen_df, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [100]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, dataset(spark, tmp_path, [], {})).count() == 0
