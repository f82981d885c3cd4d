"""Tests that the input size per profiling task stays bounded as the feed grows."""

import re

from rosterdock.operators import profiling
from rosterdock.session import input_bytes
from rosterdock.sources.tables import write_table
from tests.helpers import configured, executed_plan, raw_rows, values


def test_profiling_task_count_scales_with_feed_size(spark, tmp_path, monkeypatch):
    df = raw_rows(
        spark,
        *[{"email": email} for email in ("a", None, " ", "a", "", None, "A", "ééé")],
    )
    raw_df = write_table(df, f"{tmp_path}/feed")
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        profiling, "PROFILED_BYTES_PER_TASK", input_bytes(raw_df) // min_tasks
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        stats_df = profiling.profile_fields(raw_df)
        assert (
            int(
                re.search(
                    r"(\d+)\), REPARTITION_BY_NUM", executed_plan(stats_df)
                ).group(1)
            )
            >= min_tasks
        )
        assert values(stats_df.filter("field_name = 'email'"), *stats_df.columns) == [
            ("acme", "email", 8, 2, 2, 5, 3)
        ]
