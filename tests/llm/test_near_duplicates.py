"""Test ProbMinHash against exact probability Jaccard and clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabstand.llm import near_duplicates, queries
from cabstand.llm.components import connected_components
from cabstand.llm.hot_keys import with_group_totals
from cabstand.llm.near_duplicates import NearDuplicates
from cabstand.llm.probminhash import (
    probability_jaccard,
    similarity_upper_bounds,
    compute_sketches,
    compute_weighted_shingles,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, table, words


def shingles(text: str | None) -> Counter:
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))


def similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pairs.items()
        )
        for (x_i, y_i), count_i in weight_pairs.items()
        if x_i and y_i
    )


def brute_force_clusters(rows) -> list[tuple]:
    counts = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    hashes = [set(map(hash, doc_counts)) for doc_counts in counts]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and not hashes[a].isdisjoint(hashes[b]):
            overlap = sum(
                counts[a][shingle] for shingle in counts[a].keys() & counts[b].keys()
            )
            if (
                2 * overlap > counts[a].total()
                and similarity(counts[a], counts[b]) >= 0.8 - 1e-9
            ):
                for i in (merged := clusters[a] | clusters[b]):
                    clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (row[0], min(ids, default=None), len(c))
        for row, ids, c in zip(rows, member_ids, clusters)
    ]


def make_adversarial_rows() -> list[tuple]:
    """Build a long chain, a star cluster whose hub has the highest ID, and threshold pairs."""
    chain = [f"w{i}" for i in range(400)]
    base = words(100, 2)
    rng = random.Random(3)
    texts = [" ".join(chain[start : start + 104]) for start in range(0, 200, 8)]
    for variant in range(40):
        edited = list(base)
        for pos in rng.sample(range(100), 2):
            edited[pos] = f"edit{variant}"
        texts.append(" ".join(edited))
    rng.shuffle(texts)
    texts += [" ".join(base), " ".join(base).upper().replace(" ", "\n  ")]
    texts += [" ".join(words(size, 4)) for size in (44, 54)]
    texts += [" ".join(words(size, 5)) for size in (43, 54)]
    return [*enumerate([*texts, "a b c", "a b c", "a b d", "a b"]), *EDGE_CASE_ROWS]


def make_shingle_block(*texts: str):
    return compute_weighted_shingles(pa.array([text.encode() for text in texts]), 5)


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d e " * 9 + "f g h i j k l", "a b c d e " * 2 + "f g h i j k m n"),
        (" ".join(words(900, 1)), " ".join(words(700, 1) + words(60, 2) * 4)),
        ("a b", "a b"),
        ("", "a"),
    ],
)
def test_sketches_approximate_probability_jaccard(texts):
    block = make_shingle_block(*texts)
    expected = similarity(*map(shingles, texts))
    assert probability_jaccard(block.of(0), block.of(1)) == pytest.approx(expected)
    left, right = compute_sketches(block, 16_384)
    assert np.mean(left == right) == pytest.approx(
        expected + (1 - expected) / 256, abs=0.015
    )


def test_upper_bounds_are_at_least_exact_similarity():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("ab", (4, 1), k=rng.randrange(60))) for _ in range(60)
    ]
    weighted_sets = list(map(make_shingle_block(*texts).of, range(len(texts))))
    for query in weighted_sets:
        exact = np.array([probability_jaccard(query, other) for other in weighted_sets])
        assert np.all(similarity_upper_bounds(query, weighted_sets) >= exact - 1e-12)


def test_sketch_is_independent_of_other_texts_in_batch():
    text = " ".join(words(300, 1))
    batch_sketches = compute_sketches(
        make_shingle_block("", " ".join(words(5_000, 2)), text, "x"), 320
    )
    assert np.array_equal(
        batch_sketches[2], compute_sketches(make_shingle_block(text), 320)[0]
    )


def test_group_totals_spread_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(3_000).selectExpr(
        "id", "IF(id < 2000, NULL, id DIV 2) AS key"
    )
    totals_df = with_group_totals(skewed_df, "key", "id", size=F.count("*"))
    rows = totals_df.select("size", F.spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {2_000: 2_000, 2: 1_000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 800


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 199) for leaf in range(100, 150)),
        (300, 300),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 150), 199)
    ]
    assert to_multiset(roots_df) == to_multiset(expected)


def test_large_input_code_paths_handle_adversarial_rows(
    spark, nothing_is_small, monkeypatch
):
    for limit, value in {
        "TILE_SKETCHES": 4,
        "TILE_TEXTS": 4,
        "_FIRST_PARTNERS": 0.3,
    }.items():
        monkeypatch.setattr(near_duplicates, limit, value)
    rows = make_adversarial_rows()
    assert to_multiset(NearDuplicates().classes(table(spark, rows))) == to_multiset(
        brute_force_clusters(rows)
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = " ".join(words(200, 7))
    rows = [
        (None, text),
        (9, text + " more"),
        (8, text + " else"),
        (8, text + " else"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = table(spark, rows).withColumn(
        "odd.name", F.create_map(F.lit(1), F.lit(2))
    )
    deduped_df = NearDuplicates().keep_one_per_class(docs_df)
    dropped_rows = [
        *rows[:2],
        (1002, ""),
        (1003, " \n\t \r\n"),
        (None, None),
        (1009, "\n" * 3_000),
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        set(rows) - set(dropped_rows)
    )


def test_empty_table(spark):
    assert NearDuplicates().classes(table(spark, [])).count() == 0


def test_sample_document_clusters_match_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force_clusters(sample_rows)
    assert to_multiset(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == to_multiset(expected)
