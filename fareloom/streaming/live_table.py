"""A streaming job's per-batch changelog and the table snapshots materialized from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.operators.grouping import join_group_aggregates
from fareloom.schemas import LONG, build_schema
from fareloom.sources import Outputs, Versions
from fareloom.sources.tables import conform_to_schema, upsert

BATCH_ID_COLUMN = "batch_id"


class LiveTable:
    """A Parquet changelog (``<name>_changes/batch_id=N``) with snapshots (``<name>/version=N``).

    Each micro-batch writes rows only for the keys it changes. These replace all earlier rows with
    the same ``key``, and a row whose non-key columns are all null is a tombstone that deletes
    them. Version N is a full snapshot as of batch N; once it is written, changes up to that batch
    are never read again.
    """

    def __init__(
        self, outputs: Outputs, name: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self.key = list(key)
        self.changes = Versions(
            outputs.spark, outputs.path(f"{name}_changes"), schema, BATCH_ID_COLUMN
        )
        self.versions = outputs.versions(name, schema)

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes. A replayed batch overwrites its previous attempt."""
        self.changes.write(changes_df, batch_id)

    def current(self) -> DataFrame:
        """Return the table as of the last published batch, writing its snapshot if missing."""
        last_version = self.versions.last()
        last_batch_id = self.changes.last()
        if last_batch_id > last_version:
            changes_df = self._latest_changes(
                range(last_version + 1, last_batch_id + 1)
            )
            merged_df = upsert(
                self.versions.at(last_version).read(), changes_df, self.key
            )
            value_cols = [name for name in merged_df.columns if name not in self.key]
            self.versions.write(
                merged_df.dropna(how="all", subset=value_cols), last_batch_id
            )
        return self.versions.at(max(last_version, last_batch_id)).read()

    def amend(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` directly into the latest snapshot, bypassing the changelog."""
        snapshot = self.versions.at(self.versions.last())
        snapshot.replace(
            upsert(
                snapshot.read(),
                conform_to_schema(changes_df, snapshot.schema),
                self.key,
            )
        )

    def _latest_changes(self, batch_ids: range) -> DataFrame:
        changelog = self.changes
        reader = changelog.spark.read.schema(
            build_schema(changelog.schema, **{BATCH_ID_COLUMN: LONG})
        )
        changes_df = reader.option("basePath", changelog.path).parquet(
            *[changelog.at(batch_id).path for batch_id in batch_ids]
        )
        latest_batch_ids_df = changes_df.groupBy(*self.key).agg(
            F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )
        return join_group_aggregates(
            changes_df, latest_batch_ids_df, [*self.key, BATCH_ID_COLUMN], "left_semi"
        ).drop(BATCH_ID_COLUMN)
