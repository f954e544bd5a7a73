from cabstand.schemas import TRIP_SCHEMA
from cabstand.sources.partitioned import MAX_OPEN_FILES
from cabstand.sources.star_store import StarStore
from cabstand.streaming.loads import StarSchemaLoader
from cabstand.streaming.runs import (
    process_available_batches,
    read_stream_with_source_file,
)
from tests.helpers import (
    get_peak_heap_memory,
    generate_trips_df,
    collect_writer_metrics,
    collect_sorted_rows,
    make_zones_df,
)


def test_batch_with_many_source_files_is_written_without_sorting(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr("cabstand.sources.partitioned.SORTABLE_BYTES", 0)
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    num_files = MAX_OPEN_FILES + 8
    input_dir = str(tmp_path / "arrivals")
    generate_trips_df(spark, 1_000 * num_files, num_files).write.parquet(input_dir)
    loader = StarSchemaLoader(
        StarStore(spark, str(tmp_path / "star")), make_zones_df(spark)
    )
    stream_df = read_stream_with_source_file(spark, input_dir, TRIP_SCHEMA)
    checkpoint_dir = str(tmp_path / "checkpoint")
    writer_metrics = collect_writer_metrics(
        spark,
        lambda: process_available_batches(stream_df, checkpoint_dir, loader.absorb),
    )
    assert get_peak_heap_memory(writer_metrics) == 0
    counts_df = loader.store.facts.read().groupBy("source_file").count()
    assert collect_sorted_rows(counts_df, "count") == [(1_000,)] * num_files
