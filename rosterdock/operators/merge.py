"""Compute the change rows that upsert a batch into the serving table.

The result is equivalent to applying rows one at a time in ``creation_date`` order: new keys are inserted, and a strictly
newer row updates the target row's contact and plan details. Only two rows per key matter, the first overall and the
first with the latest date, so one aggregation with map-side combining handles any number of duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from rosterdock.operators.joins import join_lookup
from rosterdock.schema import INSERT, MEMBER_KEY, POSTIMAGE, PREIMAGE, RECORD_COLUMNS

# With an arrival timestamp, target rows store the sort keys of the source rows that supplied their values.
INSERTED_BY = "_inserted_by"
REFRESHED_BY = "_refreshed_by"
# The merge key as a struct for null-safe equality, preceded by a numeric prefix that speeds up sorting.
PACKED_KEY = ("_key_number", "_key")
# Skew threshold: the maximum number of target rows per key to send to a single task.
MAX_KEY_ROWS = 200_000


@dataclass(frozen=True)
class MergeRule:
    """Configuration for matching, ordering and updating rows in a merge.

    key: the columns that identify a member, compared with null-safe equality.
    order: all other columns except ``creation_date``, in tie-breaking order for rows with the same date.
    refreshed: the ``order`` columns that a newer row overwrites. The rest are insert-only.
    arrival: an optional arrival timestamp column. If set, rows take effect in arrival order, even when they are
        merged out of order or in different batches.
    """

    key: tuple[str, ...] = MEMBER_KEY
    order: tuple[str, ...] = (
        "file_name",
        "client_id",
        "dob",
        "gender",
        "phone",
        "email",
        "zip5",
        "plan_id",
    )
    refreshed: tuple[str, ...] = ("phone", "email", "zip5", "plan_id")
    arrival: str | None = None

    @property
    def frozen(self) -> tuple[str, ...]:
        return tuple(column for column in self.order if column not in self.refreshed)

    @property
    def deciding(self) -> tuple[str, ...]:
        """The prefix of ``order`` through its last frozen column. Later tie-breakers cannot change a frozen value."""
        return (
            self.order[: self.order.index(self.frozen[-1]) + 1] if self.frozen else ()
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required in source rows."""
        return (
            *self.key,
            "creation_date",
            *self.order,
            *([self.arrival] if self.arrival else []),
        )

    def keyed_by(self, *key: str) -> MergeRule:
        """Return a copy with a new merge key. Former key columns become insert-only, lowest-priority tie-breakers."""
        return replace(
            self,
            key=key,
            order=tuple(
                column for column in (*self.order, *self.key) if column not in key
            ),
            refreshed=tuple(column for column in self.refreshed if column not in key),
        )

    def also_refreshing(self, *columns: str) -> MergeRule:
        """Return a copy that also updates ``columns`` and uses them as the lowest-priority tie-breakers."""
        return replace(
            self, order=(*self.order, *columns), refreshed=(*self.refreshed, *columns)
        )


STANDARD_RULE = MergeRule()


def deduplicate_batch(
    batch: DataFrame,
    rule: MergeRule = STANDARD_RULE,
    count_as: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Deduplicate ``batch`` to one row per key, as if it were merged into an empty table.

    ``count_as`` names an optional column holding each key's row count. ``packed`` adds the ``PACKED_KEY`` columns that
    the result is partitioned by, so that joining on them avoids a second shuffle.
    """
    sort_columns = [
        *(["_arrival"] if rule.arrival else []),
        "creation_date",
        *rule.deciding,
    ]
    latest_first = [
        "-unix_date(creation_date) AS _age",
        *sort_columns,
        *rule.order[len(rule.deciding) :],
    ]
    ranked = batch.withColumn("_arrival", col(rule.arrival)) if rule.arrival else batch
    ranked = (
        _with_packed_key(ranked, rule.key).groupBy(*PACKED_KEY)
        if packed
        else ranked.groupBy(*rule.key)
    )
    ranked = ranked.agg(
        expr(f"min({_struct_sql(sort_columns)}) AS {INSERTED_BY}"),
        expr(f"min({_struct_sql(latest_first)}) AS _newest"),
        expr("count(*) AS _rows"),
    )
    return ranked.selectExpr(
        *(("_key.*", *PACKED_KEY) if packed else rule.key),
        *[f"{INSERTED_BY}.{column}" for column in rule.frozen],
        *[f"_newest.{column}" for column in (*rule.refreshed, "creation_date")],
        *(
            [INSERTED_BY, f"{_struct_sql(sort_columns, '_newest.')} AS {REFRESHED_BY}"]
            if rule.arrival
            else []
        ),
        *([f"_rows AS {count_as}"] if count_as else []),
    )


def _with_packed_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Rows sorted by id compress better than rows sorted by hash.
    sort_prefix = (
        zeroifnull(key[0]) if dict(df.dtypes)[key[0]] == "bigint" else F.hash(*key)
    )
    return df.withColumns(
        dict(zip(PACKED_KEY, (sort_prefix, struct(*key)), strict=True))
    )


def _struct_sql(columns: Sequence[str], prefix: str = "") -> str:
    return f"struct({', '.join(prefix + column for column in columns)})"


def as_inserts(batch: DataFrame, at: datetime) -> DataFrame:
    """Convert a deduplicated batch to insert change rows. None of its keys may already exist in the target."""
    return batch.withColumns({"ingestion_time": lit(at), "change_type": lit(INSERT)})


def has_skewed_key(
    target: DataFrame, row_count: int, rule: MergeRule = STANDARD_RULE
) -> bool:
    """Return whether any key may exceed ``MAX_KEY_ROWS`` target rows. Only per-bucket counts are shuffled."""
    if row_count <= MAX_KEY_ROWS:
        return False
    bucket = pmod(F.hash(*rule.key), lit(10 * row_count // MAX_KEY_ROWS))
    return (
        not target.groupBy(bucket).count().filter(col("count") > MAX_KEY_ROWS).isEmpty()
    )


def merge_whole(
    target: DataFrame, batch: DataFrame, at: datetime, rule: MergeRule = STANDARD_RULE
) -> DataFrame:
    """Return the change rows for a deduplicated batch, plus the unchanged target rows with a null ``change_type``.

    A single full outer join produces both and shuffles each side once. It cannot split a skewed key across tasks; see
    ``has_skewed_key``. The batch's columns must be a subset of the target's, with the same types.
    """
    source = batch if "_key" in batch.columns else _with_packed_key(batch, rule.key)
    source = source.withColumn("ingestion_time", lit(at))
    value_columns = [
        name for name in source.columns if name not in (*rule.key, *PACKED_KEY)
    ]
    packed_target = (
        _with_packed_key(target, rule.key)
        .withColumn("_is_stored", lit(True))
        .drop(*rule.key)
    )
    update_conditions = _build_update_conditions(rule)
    change_types_sql = f"""
        CASE WHEN _is_stored IS NULL THEN array('{INSERT}')
             WHEN {" OR ".join(dict.fromkeys(update_conditions.values()))} THEN array('{PREIMAGE}', '{POSTIMAGE}') END
    """

    def build_column_sql(name: str) -> str:
        if name in rule.key:
            return f"_key.{name}"
        if name in value_columns:
            use_source = f"change_type = '{INSERT}' OR change_type = '{POSTIMAGE}' AND ({update_conditions.get(name, 'false')})"
            return f"if({use_source}, sent.{name}, {name}) AS {name}"
        return (
            f"if(change_type IS NULL, {name}, NULL) AS {name}"
            if name in (INSERTED_BY, REFRESHED_BY)
            else name
        )

    return (
        packed_target.join(
            source.selectExpr(*PACKED_KEY, f"{_struct_sql(value_columns)} AS sent"),
            list(PACKED_KEY),
            "full",
        )
        .withColumn("change_type", explode_outer(expr(change_types_sql)))
        .selectExpr(*map(build_column_sql, target.columns), "change_type")
    )


def match_target_rows(
    target: DataFrame, batch: DataFrame, at: datetime, rule: MergeRule = STANDARD_RULE
) -> DataFrame:
    """Return the target rows whose key is in a deduplicated batch, with the batch's values in a ``sent`` struct.

    Target keys may repeat any number of times, so this uses an inner join: in an outer join, Spark could not split
    skewed partitions on the target side.
    """
    source = batch.withColumn("ingestion_time", lit(at))
    source = source.selectExpr(
        *rule.key,
        f"{_struct_sql([name for name in source.columns if name not in rule.key])} AS sent",
    )
    # A row updated without an arrival timestamp loses its sort keys and then counts as the earliest for its date.
    return join_lookup(
        target if rule.arrival else target.drop(INSERTED_BY, REFRESHED_BY),
        source,
        rule.key,
        "inner",
    )


def compute_merge_changes(
    matched: DataFrame, batch: DataFrame, at: datetime, rule: MergeRule = STANDARD_RULE
) -> DataFrame:
    """Return the inserts, preimages and postimages for a deduplicated batch, given its ``matched`` target rows."""
    unmatched = join_lookup(
        batch, matched.select(*rule.key).distinct(), rule.key, "left_anti"
    )
    updates = _build_update_images(
        matched, matched.drop("sent").columns, _build_update_conditions(rule)
    )
    return updates.unionByName(as_inserts(unmatched, at), allowMissingColumns=True)


def _build_update_conditions(rule: MergeRule) -> dict[str, str]:
    """Map each updatable column to the SQL condition under which the source value in ``sent`` overwrites it."""
    is_newer = "sent.creation_date > creation_date"
    update_columns = (*rule.refreshed, "creation_date", "ingestion_time")
    if not rule.arrival:
        return dict.fromkeys(update_columns, is_newer)
    sort_columns = (REFRESHED_BY, *rule.order[len(rule.deciding) :])
    wins_tie = f"sent.creation_date = creation_date AND {_struct_sql(sort_columns, 'sent.')} < {_struct_sql(sort_columns)}"
    return {
        **dict.fromkeys((*update_columns, REFRESHED_BY), f"{is_newer} OR {wins_tie}"),
        **dict.fromkeys(
            (*rule.frozen, INSERTED_BY), f"sent.{INSERTED_BY} < {INSERTED_BY}"
        ),
    }


def _build_update_images(
    matched: DataFrame, columns: Sequence[str], update_conditions: Mapping[str, str]
) -> DataFrame:
    select_exprs = [
        (
            f"if(change_type = '{POSTIMAGE}' AND ({update_conditions[name]}), sent.{name}, {name}) AS {name}"
            if name in update_conditions
            else name
        )
        for name in columns
    ]
    return (
        matched.filter(" OR ".join(dict.fromkeys(update_conditions.values())))
        .withColumn("change_type", explode(lit([PREIMAGE, POSTIMAGE])))
        .selectExpr(*select_exprs, "change_type")
    )


def deduplicate_by_key(members: DataFrame) -> DataFrame:
    """Deduplicate a serving table by key using merge semantics, adding each key's row count as ``stored_rows``."""
    order = (
        "file_name",
        "dob",
        "gender",
        "phone",
        "email",
        "zip5",
        "plan_id",
        "client_id",
    )
    rule = MergeRule(order=order).also_refreshing(
        *[name for name in members.columns if name not in RECORD_COLUMNS]
    )
    return deduplicate_batch(members, rule, count_as="stored_rows").select(
        *members.columns, "stored_rows"
    )
