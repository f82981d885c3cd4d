"""Load a serving table with PII replaced by tokens, and maintain a token vault for detokenization.

The vault is a separate, access-restricted store. The quarantine table still holds rejected rows in their raw form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lower, struct, unhex

from rosterdock.functions.masking import token
from rosterdock.jobs.load import validate_and_route_batch, upsert
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.operators.merge import MergeRule, deduplicate_batch
from rosterdock.operators.privacy import TOKEN_COLUMNS, pseudonymize
from rosterdock.schema import ADDITION_CHANGE_TYPES, AUDIT_SCHEMA, QUARANTINE_SCHEMA
from rosterdock.sources.store import TableStore
from rosterdock.sources.tables import reused
from rosterdock.sources.warehouse import AUDIT, MEMBERS, QUARANTINE

TOKENS_TABLE = "tokens"
TOKENIZED_SCHEMA = (
    f"{', '.join(f'{column} string' for column in TOKEN_COLUMNS.values())}, birth_year int, zip3 string, "
    "gender string, plan_id string, client_id string, creation_date date, ingestion_time timestamp"
)

# Ties are broken on the plaintext values before tokenization, so this rule needs no ordering.
_TOKEN_RULE = MergeRule(
    key=("member_token", "first_name_token", "last_name_token"),
    order=(),
    refreshed=("phone_token", "email_token", "zip3", "plan_id"),
)
# Low-cardinality fields: many members share the same value.
_NAME_COLUMNS = ("first_name", "last_name")


def _distinct_token_digests(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the distinct tokens in ``columns`` as binary digests, which are half the size of hex strings to shuffle."""
    return df.select(explode(array(*map(unhex, columns))).alias("digest")).distinct()


class TokenizedWarehouse(TableStore):
    """Serving, quarantine and audit tables under ``root``, with the token ``vault`` under ``vault_root``."""

    def __init__(self, spark: SparkSession, root: str, vault_root: str) -> None:
        super().__init__(
            spark,
            root,
            {
                MEMBERS: TOKENIZED_SCHEMA,
                QUARANTINE: QUARANTINE_SCHEMA,
                AUDIT: AUDIT_SCHEMA,
            },
        )
        self.vault = TableStore(
            spark, vault_root, {TOKENS_TABLE: "token string, value string"}
        )

    def load(self, raw_df: DataFrame, salt: str, run_id: str | None = None) -> None:
        """Quarantine, audit and upsert a batch. The vault commits first, so every stored token can be detokenized."""
        with self.transaction("tokenized load", run_id) as transaction:

            def tokenize_and_upsert(accepted_df: DataFrame) -> None:
                with reused(
                    deduplicate_batch(accepted_df), accepted_df
                ) as plaintext_df:
                    changes_df = upsert(
                        transaction,
                        pseudonymize(plaintext_df, salt, ["creation_date"]),
                        _TOKEN_RULE,
                    )
                    self._remember(
                        changes_df.filter(
                            col("change_type").isin(*ADDITION_CHANGE_TYPES)
                        ),
                        plaintext_df,
                        salt,
                    )

            validate_and_route_batch(transaction, raw_df, tokenize_and_upsert)

    def reveal(self, df: DataFrame) -> DataFrame:
        """Detokenize serving table rows by adding a plaintext column for each token column."""
        tokens_df = self.vault.read(TOKENS_TABLE).select(
            unhex("token").alias("digest"), "value"
        )
        name_digests_df = broadcast_if_small(
            _distinct_token_digests(
                df, [TOKEN_COLUMNS[field] for field in _NAME_COLUMNS]
            )
        )
        names_df = broadcast_if_small(
            tokens_df.join(name_digests_df, "digest", "left_semi")
        )
        result_df = df.withColumns(
            {column: unhex(column) for column in TOKEN_COLUMNS.values()}
        )
        for field in sorted(TOKEN_COLUMNS, key=lambda field: field in _NAME_COLUMNS):
            column = TOKEN_COLUMNS[field]
            result_df = join_lookup(
                result_df,
                (names_df if field in _NAME_COLUMNS else tokens_df).toDF(column, field),
                [column],
            )
        hex_tokens = {column: lower(F.hex(column)) for column in TOKEN_COLUMNS.values()}
        result_df = result_df.withColumns(
            hex_tokens | {"member_id": col("member_id").try_cast("bigint")}
        )
        return result_df.select(*df.columns, *TOKEN_COLUMNS)

    def _remember(
        self, upserted_df: DataFrame, plaintext_df: DataFrame, salt: str
    ) -> None:
        """Append the upserted rows' tokens and plaintext values to the vault, skipping existing tokens."""
        pairs = [
            struct(
                unhex(token(field, salt)).alias("digest"),
                col(field).cast("string").alias("value"),
            )
            for field in TOKEN_COLUMNS
        ]
        entries_df = plaintext_df.select(inline(array(*pairs))).dropDuplicates(
            ["digest"]
        )
        with self.vault.transaction("extend vault") as transaction:
            existing_df = transaction.read(TOKENS_TABLE).select(
                unhex("token").alias("digest")
            )
            missing_df = _distinct_token_digests(
                upserted_df, TOKEN_COLUMNS.values()
            ).join(existing_df, "digest", "left_anti")
            new_entries_df = entries_df.join(missing_df, "digest", "left_semi")
            transaction.append(
                TOKENS_TABLE,
                new_entries_df.select(lower(F.hex("digest")).alias("token"), "value"),
            )
