"""Compare approximate aggregations with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from rosterdock.operators.sketches import (
    LAG_PERCENTILES,
    build_daily_member_sketches,
    find_frequent_member_ids,
    estimate_distinct_members,
)
from rosterdock.plans import estimates
from rosterdock.plans.inputs_sql import ACCEPTED_FEED, VALIDATED_FEED
from tests.helpers import row_multiset, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_member_estimates_are_within_five_percent(spark, data_dir):
    query = f"SELECT client_id, count(*), count(DISTINCT member_id) FROM {ACCEPTED_FEED} GROUP BY ROLLUP (client_id)"
    exact = {
        client: counts for client, *counts in row_multiset(run_sql(data_dir, query))
    }
    approx = estimates.approx_members_by_client(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for client, row_count, member_count in approx:
        assert [row_count, member_count] == [
            exact[client][0],
            pytest.approx(exact[client][1], rel=0.05, abs=2),
        ]


def test_lag_percentile_rank_error_is_within_one_percent(spark, data_dir):
    lag_expr = "CAST(floor(epoch(landed_at) - epoch(creation_date)) AS BIGINT)"
    query = f"SELECT client_id, list_sort(list({lag_expr})) FROM {VALIDATED_FEED} WHERE creation_date NOT NULL GROUP BY 1"
    exact = dict(list(row_multiset(run_sql(data_dir, query))))
    approx = estimates.approx_delivery_lag(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for row in approx:
        lags = exact[row.client_id]
        assert (row.total_rows, row.max_lag) == (len(lags), lags[-1])
        for name, quantile in LAG_PERCENTILES.items():
            lower_rank = bisect_left(lags, row[name]) / len(lags)
            upper_rank = bisect_right(lags, row[name]) / len(lags)
            assert (
                lower_rank < upper_rank
                and lower_rank <= quantile + 0.01
                and upper_rank >= quantile - 0.01
            )


def test_frequent_ids_include_all_heavy_hitters_and_exclude_rare_ids(spark, data_dir):
    query = f"SELECT member_id, count(*) FROM {VALIDATED_FEED} WHERE member_id NOT NULL GROUP BY 1"
    exact = dict(list(row_multiset(run_sql(data_dir, query))))
    approx = dict(estimates.approx_hot_member_ids(spark, data_dir).collect())
    total = sum(exact.values())
    assert (
        {member_id for member_id, count in exact.items() if count >= 0.005 * total}
        <= set(approx)
        != set()
    )
    assert all(
        exact[member_id] >= 0.0025 * total >= abs(count - exact[member_id])
        for member_id, count in approx.items()
    )


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    member_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 3100 THEN -2 WHEN id < 4400 THEN -3 ELSE id END AS member_id"
    approx = dict(
        find_frequent_member_ids(
            spark.range(0, 400_000, 1, 4).selectExpr(member_id_expr)
        ).collect()
    )
    assert approx == {
        -1: pytest.approx(133_334, abs=1000),
        -2: pytest.approx(2066, abs=1000),
    }


def test_finds_no_frequent_ids_when_all_ids_are_null(spark):
    assert (
        find_frequent_member_ids(
            spark.range(9).selectExpr("nullif(id, id) AS member_id")
        ).collect()
        == []
    )


def test_daily_sketches_have_bounded_size_and_deduplicate_members_across_days(spark):
    feed_df = spark.range(400_000).selectExpr(
        "'acme' AS client_id",
        "id % 300000 AS member_id",
        "timestamp_seconds(id) AS landed_at",
    )
    sketches_df = build_daily_member_sketches(feed_df)
    assert max(len(row.member_sketch) for row in sketches_df.collect()) < 17_000
    assert [
        row.approx_members for row in estimate_distinct_members(sketches_df).collect()
    ] == [pytest.approx(3e5, 0.03)] * 2
