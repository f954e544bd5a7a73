from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F
from cabstand.reports import dashboard, extracts, queries, sql
from cabstand.reports.view import star_join, build_trip_view
from cabstand.schemas import FACT
from cabstand.sources.dataset import read_star
from tests.helpers import collect_sorted_rows, fetch_sql_rows, trip


def test_capped_view_is_subset_of_full_view_with_exact_row_count(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    orphan_facts = star[FACT].withColumn("id_vendor", F.explode(F.lit([-1] * 30)))
    star_with_orphans = {**star, FACT: star[FACT].union(orphan_facts)}
    full_view_counts = Counter(collect_sorted_rows(build_trip_view(star)))
    total = full_view_counts.total()
    for tables, max_rows in (
        (star, 1),
        (star, total - 1),
        (star, total),
        (star_with_orphans, 200),
    ):
        extract = extracts.build_capped_view(tables, max_rows)
        assert (
            collect_sorted_rows(extract, "capped") == [(max_rows < total,)] * max_rows
        )
        assert Counter(collect_sorted_rows(extract.drop("capped"))) <= full_view_counts


def test_capped_view_does_not_collapse_to_single_partition(spark, sample_dir):
    star = read_star(spark, sample_dir)
    extract = extracts.build_capped_view(
        {**star, FACT: star[FACT].repartition(6)}, 9_000
    )
    assert extract.count() == 9_000
    assert extract.select(F.spark_partition_id()).distinct().count() > 1


def test_facts_are_sampled_before_join(spark, sample_dir, monkeypatch):
    join_input_counts = []

    def spy_star_join(star):
        join_input_counts.append(star[FACT].count())
        return star_join(star)

    monkeypatch.setattr(extracts, "star_join", spy_star_join)
    star = read_star(spark, sample_dir)
    extracts.sample_trips(star)
    assert join_input_counts[0] < star[FACT].count() / 5


def test_sampling_is_partition_invariant_and_treats_duplicates_independently(spark):
    df = spark.range(60_000).selectExpr("if(id < 30000, NULL, id) AS value")
    sample = collect_sorted_rows(extracts.deterministic_sample(df, 10, seed=1))
    assert sample == collect_sorted_rows(
        extracts.deterministic_sample(df.repartition(3), 10, seed=1)
    )
    assert sample != collect_sorted_rows(extracts.deterministic_sample(df, 10, seed=2))
    assert sample.count((None,)) == pytest.approx(3000, abs=250)
    assert len(sample) == pytest.approx(6000, abs=350)


def test_sampled_estimates_are_within_five_standard_errors(spark, data_dir):
    yearly_counts_sql = f"WITH {sql.TRIPS} SELECT year, count(*) FROM trips WHERE year IS NOT NULL GROUP BY 1"
    exact_counts = dict(fetch_sql_rows(yearly_counts_sql, data_dir))
    estimates = dict(
        collect_sorted_rows(
            queries.sampled_dashboard(spark, data_dir), "year", "estimated_trips"
        )
    )
    assert estimates.keys() <= exact_counts.keys()
    assert all(
        abs(estimates.get(year, 0) - n) <= 30 + 15 * sqrt(n)
        for year, n in exact_counts.items()
    )
