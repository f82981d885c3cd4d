"""Surrogate keys for member IDs. Keep the mapping in a separate store with restricted access."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, sha2, xxhash64

from rosterdock.operators.joins import join_lookup
from rosterdock.sources.store import TableStore, Transaction

MAPPING_TABLE = "surrogate_keys"

_LOADS_MARKER = "surrogate loads"
_MAX_KEY_MARKER = "greatest surrogate key"
# IDs are numbered within random hash buckets to avoid numbering them all in a single task.
_NUM_BUCKETS = 65_536


def extend_mapping(vault: TableStore, df: DataFrame) -> None:
    """Assign a surrogate key to every unmapped ``member_id`` in ``df``. Existing keys never change.

    Keys are sequence numbers, assigned in an order derived from a random salt that is never stored.
    """
    with vault.transaction("extend surrogate keys") as transaction:
        _add_keys(transaction, df)


def rebuild_mapping(
    vault: TableStore, df: DataFrame, previous_vault: TableStore | None = None
) -> None:
    """Populate a new vault with keys for exactly the IDs in ``df``. IDs in ``previous_vault`` keep their keys.

    The keys of omitted IDs are never reassigned.
    """
    with vault.transaction("renew surrogate keys") as transaction:
        if previous_vault:
            snapshot = previous_vault.snapshot()
            transaction.marks = snapshot.marks
            transaction.append(
                MAPPING_TABLE,
                snapshot.read(MAPPING_TABLE).join(
                    df.select("member_id").distinct(), "member_id"
                ),
            )
        _add_keys(transaction, df)


def _add_keys(transaction: Transaction, df: DataFrame) -> None:
    member_ids = df.select("member_id").distinct()
    max_key = transaction.marks.get(_MAX_KEY_MARKER, 0)
    observation = Observation()
    if transaction.has_rows(MAPPING_TABLE):
        member_ids = member_ids.join(
            transaction.read(MAPPING_TABLE), "member_id", "left_anti"
        )
    load_no = transaction.marks[_LOADS_MARKER] = (
        transaction.marks.get(_LOADS_MARKER, 0) + 1
    )
    new_keys = _assign_keys_above(member_ids, max_key).withColumn(
        "load_no", lit(load_no)
    )
    transaction.append(
        MAPPING_TABLE,
        new_keys.observe(observation, F.max("surrogate_key").alias("greatest")),
    )
    transaction.marks[_MAX_KEY_MARKER] = observation.get["greatest"] or max_key


def _assign_keys_above(member_ids: DataFrame, max_key: int) -> DataFrame:
    salted_hash = xxhash64(
        sha2(concat(lit(secrets.token_hex()), col("member_id").cast("string")), 256)
    )
    bucketed_df = member_ids.withColumn("lot", salted_hash).withColumn(
        "group", pmod("lot", lit(_NUM_BUCKETS))
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("group").orderBy("lot", "member_id"))
        .cast("bigint")
    )
    # Reserve two consecutive keys per ID, and use the second if the first equals the member ID.
    candidate_key = max_key + 2 * (row_number * _NUM_BUCKETS + col("group"))
    return bucketed_df.withColumn("number", candidate_key).selectExpr(
        "member_id", "number + int(number = member_id) AS surrogate_key"
    )


def with_surrogate_keys(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``member_id`` with ``surrogate_key``, preserving column order."""
    columns = [
        "surrogate_key" if column == "member_id" else column for column in df.columns
    ]
    return join_lookup(
        df, mapping.select("member_id", "surrogate_key"), ["member_id"]
    ).select(*columns)
