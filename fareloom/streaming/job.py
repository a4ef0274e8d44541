"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareloom.session import unless_set
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Outputs
from fareloom.sources.folders import HadoopPath
from fareloom.streaming.live_table import LiveTable

# Use RocksDB because state holds an entry for every key ever seen and would outgrow the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost blocks are recomputed from the batch's input."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming query and the tables it maintains in one output directory.

    The checkpoint holds the source offsets and, in its state store, all the history a job needs,
    so a micro-batch never reads the output of earlier ones. After a crash, the last micro-batch is
    replayed with the same ``batch_id`` and overwrites its previous output.

    Jobs do not set a watermark, because input can arrive weeks late and must not be dropped.
    Callers that can bound the delay may pass a watermarked stream, which also bounds state keyed
    by event time.
    """

    name: str
    # Input tables to stream, mapped to their required columns. The ID column must come first.
    reads: Mapping[str, StructType]
    # Settings that affect the job's state and output. Combined with its options to form ``rules``.
    depends_on: Sequence[str] = ()

    def __init__(
        self, outputs: Outputs, settings: Settings = DEFAULTS, **options
    ) -> None:
        self.outputs = outputs
        self.settings = settings
        self.rules = {
            name: getattr(settings, name) for name in self.depends_on
        } | options

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are written to :meth:`sink`."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed micro-batch."""

    def work_path(self, name: str) -> str:
        """Return a path in this job's private working directory under the output directory."""
        return self.outputs.path(f"streams/{self.name}/{name}")

    def first_rules(self) -> dict | None:
        """Return the ``rules`` saved on the first start in this output directory, or None."""
        rules_file = self._rules_file()
        return json.loads(rules_file.read_text()) if rules_file.exists() else None

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a ``trigger_interval``, the query processes all available input and stops. State is
        kept in RocksDB unless the session configures a state store provider. Resuming with
        different ``rules`` raises ``ValueError``, since past input would not be reprocessed.
        """
        changes_df = self.changes(*streams)
        self._keep_to_first_rules()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = changes_df.writeStream.option(
            "checkpointLocation", self.work_path("checkpoint")
        )
        # A query copies the session config on start, so the override can be temporary.
        with unless_set(changes_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return self.sink(writer).trigger(**trigger).start()

    def _rules_file(self) -> HadoopPath:
        return HadoopPath.at(self.outputs.spark, self.work_path("rules.json"))

    def _keep_to_first_rules(self) -> None:
        saved_rules = self.first_rules()
        current_rules_json = json.dumps(self.rules, default=str)
        if saved_rules is None:
            self._rules_file().write_text(current_rules_json)
        elif saved_rules != json.loads(current_rules_json):
            raise ValueError(
                f"{self.name} was started with {json.dumps(saved_rules)} on this folder: "
                f"use a new one for {current_rules_json}"
            )


class UpsertStreamJob(StreamJob):
    """A streaming job that upserts each micro-batch into ``table``."""

    table: LiveTable

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the changes from one micro-batch."""
        self.table.publish(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
