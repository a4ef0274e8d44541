"""Input tables for all jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom import schemas
from fareloom.session import read_with_split_size, create_empty_df
from fareloom.sources.folders import HadoopPath, exists
from fareloom.sources.tables import Dataset

# Each task sorts or groups all the legs it reads, which expand to about 25x their on-disk size.
LEG_SPLIT_BYTES = 16 * 2**20
# Each task also groups all the ledger entries it reads, and 1 MB holds about 500,000 of them.
LEDGER_SPLIT_BYTES = 2**20


@dataclass(frozen=True)
class Inputs:
    """An input directory with one Parquet file or dataset per table, named ``<table>.parquet``.

    Schemas are explicit, so opening a table reads no files and triggers no Spark job.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read table ``name``, selecting only the columns in ``schema``."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def read_if_there(self, name: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        # A missing input directory indicates a mistyped path, not a first run, so it still fails.
        if not exists(self.spark, self.path(name)) and exists(self.spark, self.folder):
            return create_empty_df(self.spark, schema)
        return self.read(name, schema)

    def read_in_splits(
        self, name: str, schema: StructType, max_bytes: int
    ) -> DataFrame:
        """Like :meth:`read_if_there`, but limit each input split to ``max_bytes``."""

        def read_table(spark: SparkSession) -> DataFrame:
            return replace(self, spark=spark).read_if_there(name, schema)

        return read_with_split_size(self.spark, max_bytes, read_table)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to table ``name``. An existing table must be a directory, not a file."""
        Dataset(self.spark, self.path(name), df.schema).append(df)

    @property
    def destinations(self) -> DataFrame:
        """Airport codes and their city names."""
        return self.read("destinations", schemas.DESTINATIONS_SCHEMA)

    @property
    def runs(self) -> DataFrame:
        """One row per search request: origin, passengers, destinations and the raw date range."""
        return self.read("search_runs", schemas.SEARCH_RUNS_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """One row per fetch attempt of a cash search. Rows with the same ID are duplicates."""
        return self.read("search_responses", schemas.SEARCH_RESPONSES_SCHEMA)

    @property
    def legs(self) -> DataFrame:
        """One-way flights stored by previous sessions; empty if the table is missing."""
        return self.read_in_splits(
            "stored_legs", schemas.STORED_LEGS_SCHEMA, LEG_SPLIT_BYTES
        )

    @property
    def leg_splits(self) -> int:
        """Number of input splits for :attr:`legs`, estimated from its total file size."""
        return math.ceil(
            HadoopPath.at(self.spark, self.path("stored_legs")).size() / LEG_SPLIT_BYTES
        )

    @property
    def ledger(self) -> DataFrame:
        """Searches completed by previous sessions; empty if the table is missing."""
        return self.read_in_splits(
            "progress_keys", schemas.LEDGER_SCHEMA, LEDGER_SPLIT_BYTES
        )

    @property
    def run_files(self) -> DataFrame:
        """Text files of archived runs, one row per file."""
        return self.read("run_files", schemas.RUN_FILES_SCHEMA)

    @property
    def award_pages(self) -> DataFrame:
        """One row per page load of an award search. Rows with the same ID are duplicates."""
        return self.read("award_pages", schemas.AWARD_PAGES_SCHEMA)

    @property
    def award_replies(self) -> DataFrame:
        """The external extractor's reply for each page. Rows with the same ID are duplicates."""
        return self.read("award_replies", schemas.AWARD_REPLIES_SCHEMA)

    @property
    def award_offers(self) -> DataFrame:
        """Unfiltered award flights stored by previous sessions; empty if the table is missing."""
        return self.read_if_there("award_offers", schemas.AWARD_OFFERS_SCHEMA)
