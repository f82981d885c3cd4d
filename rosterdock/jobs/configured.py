"""Config-driven pipeline from client source folders to destinations. Onboarding a client needs no code changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from rosterdock.jobs.load import LoadSettings
from rosterdock.jobs.migrations import reconcile_with_registry
from rosterdock.jobs.publishing import route_members
from rosterdock.operators.layouts import with_registered_names
from rosterdock.schema import MEMBER_FIELDS
from rosterdock.sources.csv_text import chunks_from_lines, read_columns
from rosterdock.sources.files import HadoopFolder
from rosterdock.sources.store import TableStore
from rosterdock.sources.warehouse import MEMBERS, Warehouse
from rosterdock.streaming.ingest import ingest_folder


@dataclass(frozen=True)
class Clients:
    """Client configuration tables. See ``schema`` for their columns.

    sources: each client's active flag, registered layout and destination.
    paths: each client's source folders, relative to the landing folder. Subfolders are included.
    registry, rules: the registered file layouts, and per-client transformations and checks.
    """

    sources: DataFrame
    paths: DataFrame
    registry: DataFrame
    rules: DataFrame | None = None

    def load_settings(self, landing: str) -> LoadSettings:
        """Build the settings used to validate client rows during a load or quarantine replay."""
        root = HadoopFolder(self.sources.sparkSession, landing).plain_uri()
        active_paths = self.paths.join(
            self.sources.filter("is_active"), "client_id", "left_semi"
        )
        folders = active_paths.select(
            "client_id", concat(lit(f"{root}/"), "source_path").alias("folder")
        )
        return LoadSettings(
            recover_names=True,
            enforce_types=True,
            client_folders=folders,
            client_rules=self.rules,
        )

    def read_rows(self, lines: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        """Parse lines into raw rows, resolving columns from the file header and the client's registered layout."""
        chunks = chunks_from_lines(
            lines,
            lambda headers: with_registered_names(headers, self.sources, self.registry),
        )
        return read_columns(chunks, [*MEMBER_FIELDS, *extra_columns])


def run_configured(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    config: Clients,
    destinations: TableStore,
    run_id: str | None = None,
) -> dict[str, str]:
    """Load new files using each client's layout and rules, then update the destinations.

    Rows from inactive or unknown clients, or from outside their client's source folders, are quarantined and can be
    replayed once the configuration allows them. A run that finds nothing new writes nothing. Returns the registered
    columns that could not be added to the serving table, mapped to their rejection reasons.
    """
    rejected_columns = reconcile_with_registry(
        warehouse, config.sources, config.registry
    )
    settings = config.load_settings(landing)
    ingest_folder(
        warehouse,
        landing,
        checkpoint,
        settings,
        run_id=run_id,
        to_rows=config.read_rows,
    )
    snapshot = warehouse.snapshot()
    route_members(
        destinations, snapshot.read(MEMBERS), config.sources, snapshot.version
    )
    return rejected_columns
