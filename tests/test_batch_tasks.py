"""Tests for how the batch job partitions its input files."""

from rosterdock.jobs import batch
from tests.helpers import configured, csv_text


def test_batch_packs_small_files_into_one_partition(
    spark, warehouse, landing, monkeypatch
):
    for file_number in range(70):
        (landing / f"acme_2026-03-02_{file_number}.csv").write_text(csv_text({}))
    batch_stats = []

    def fake_load_batch(transaction, raw_df, *args):
        batch_stats.append((raw_df.rdd.getNumPartitions(), raw_df.count()))

    monkeypatch.setattr(batch, "load_batch", fake_load_batch)
    with configured(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "4m",
        },
    ):
        spark.conf.unset("spark.sql.files.openCostInBytes")
        batch.run_batch(warehouse, str(landing))
    assert batch_stats == [(1, 70)]
