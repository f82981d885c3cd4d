"""Tests for the storage and shuffle costs of tokenized tables."""

import pyarrow.parquet as pq

from rosterdock.jobs.tokenized import TokenizedWarehouse
from rosterdock.sources.warehouse import MEMBERS
from tests.helpers import row_multiset, configured, executed_plan, raw_rows, values


def test_names_are_detokenized_without_shuffle_and_tokens_are_compressed(
    spark, tmp_path
):
    warehouse = TokenizedWarehouse(spark, f"{tmp_path}/tables", f"{tmp_path}/vault")
    warehouse.load(
        raw_rows(
            spark, {}, {"first_name": None, "last_name": "Ada"}, {"first_name": ""}
        ),
        "made-up salt",
    )
    tokenized_df = warehouse.read(MEMBERS)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        detokenized_df = warehouse.reveal(tokenized_df)
        assert executed_plan(detokenized_df).count("SortMergeJoin") == 3
    assert values(detokenized_df, "first_name", "last_name") == [
        (None, "Ada"),
        ("", "Quill"),
        ("Ada", "Quill"),
    ]
    assert row_multiset(detokenized_df.select(*tokenized_df.columns)) == row_multiset(
        tokenized_df
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
