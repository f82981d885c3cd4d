"""Tests for inferring columns from incoming files."""

from rosterdock.jobs.migrations import add_inferred_columns
from rosterdock.sources.csv_text import read_chunks
from tests.helpers import with_read_counter, csv_text


def test_column_inference_reads_each_line_once(spark, warehouse, landing):
    (landing / "acme_2026-03-02.csv").write_text(csv_text({}, {}))
    read_counter = spark.sparkContext.accumulator(0)
    assert (
        add_inferred_columns(
            warehouse, with_read_counter(read_chunks(spark, str(landing)), read_counter)
        )
        == {}
    )
    assert read_counter.value == 3
