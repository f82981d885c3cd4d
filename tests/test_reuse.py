"""Tests for whether a reused DataFrame is cached or materialized to disk."""

from rosterdock.sources.tables import reused
from tests.helpers import values


def test_materializes_to_disk_when_source_is_too_large_for_one_task_to_cache(spark):
    source_df = spark.range(6_000_000)
    with reused(source_df.filter("id < 3"), source_df) as df:
        assert not df.is_cached and df.inputFiles()
        assert values(df, "id") == [0, 1, 2]


def test_join_does_not_inflate_size_estimate_of_small_source(spark):
    source_df = spark.range(50_000).join(spark.range(50_000), "id")
    with reused(source_df, source_df) as df:
        assert df.is_cached
