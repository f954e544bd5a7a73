"""Test the Katz model against an in-memory reference and its baseline scores against SQL."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from math import log10

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstand.llm import queries, sql
from cabstand.llm.katz import KatzModel, good_turing_discounts
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, table

END, UNKNOWN = b" ", b"  "


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in pairwise([END, *tokenize(text)]):
                self.after[()][word] += 1
                self.after[(context,)][word] += 1
        count_of_counts = [Counter(), Counter()]
        for context, word_counts in self.after.items():
            count_of_counts[len(context)].update(word_counts.values())
        self.discounts = [
            good_turing_discounts([freqs[r] for r in range(7)])
            for freqs in count_of_counts
        ]
        self.distribution = cache(self.distribution)

    def distribution(self, context) -> tuple[dict, float]:
        """Return the probabilities of words observed after a context and its backoff weight."""
        counts = self.after[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(self.probability(word, context[1:]) for word in probs) if context else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, word, context) -> float:
        probs, backoff = self.distribution(context)
        if word in probs:
            return probs[word]
        return backoff * (self.probability(word, context[1:]) if context else 1)

    def score(self, text) -> float:
        return sum(
            log10(self.probability(w, (v,)))
            for v, w in pairwise([END, *tokenize(text)])
        )


def assert_scores(scores, rows, reference: ReferenceKatzModel) -> None:
    actual = sorted((str(row.doc_id), row.n_tokens, row.score) for row in scores)
    expected = sorted(
        (str(doc_id), len(tokenize(text)), reference.score(text))
        for doc_id, text in rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )


def generate_zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(80))


def test_total_discount_equals_singleton_mass():
    frequencies = [0, 1000, 300, 150, 90, 60, 45]
    discounts = good_turing_discounts(frequencies)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.27) / (1 - 0.27)) and discounts[6] == 1
    )
    assert sum(
        (1 - d) * r * n for r, (d, n) in enumerate(zip(discounts, frequencies))
    ) == (pytest.approx(1000))
    assert set(good_turing_discounts([0, 0, 5, 0, 0, 0, 9])) == {1}


def test_edge_case_and_unseen_text_scores_match_normalised_reference(spark, tmp_path):
    rows = [(i, generate_zipf_text(i)) for i in range(90)] + [
        (91, "always together " * 9),
        *EDGE_CASE_ROWS,
    ]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    model, scores_df = KatzModel.fit_and_score(
        table(spark, rows), F.col("doc_id") % 3 != 0
    )
    reference = ReferenceKatzModel(train_texts)
    assert_scores(scores_df.collect(), rows, reference)
    unseen_rows = [
        (1, "always apart never seen w1"),
        (2, None),
        (3, generate_zipf_text(500)),
    ]
    model.save(str(tmp_path))
    loaded_model = KatzModel.load(spark, str(tmp_path))
    assert_scores(
        loaded_model.score(table(spark, unseen_rows)).collect(), unseen_rows, reference
    )
    for context in (END, UNKNOWN, b"w1", b"w7", b"always"):
        total = sum(
            reference.probability(word, (context,))
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_training_set_scores_zero(spark, rows):
    _, scores_df = KatzModel.fit_and_score(table(spark, rows), F.lit(False))
    assert to_multiset(scores_df) == to_multiset(
        (1, False, 3, 0, 0.0, 0.0) for _ in rows
    )


def test_sample_scores_match_reference_and_beat_baseline(
    spark, sample_dir, sample_rows
):
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    scores = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert_scores(
        scores,
        sample_rows,
        ReferenceKatzModel(t for i, t in sample_rows if i not in held_out_ids),
    )
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
    connection.register("held_out_ids", pa.table({"doc_id": list(held_out_ids)}))
    for row, expected in zip(
        scores, sorted(connection.sql(sql.ADD_ONE_SCORES).fetchall())
    ):
        assert row[:5] == expected[:5] and row.base_score == pytest.approx(
            expected[5], rel=1e-9
        )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
