"""Streaming jobs for award pages and extractor replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.award_pages import is_page_loaded
from fareloom.schemas import (
    AWARD_PAGES_SCHEMA,
    AWARD_REPLIES_SCHEMA,
    AWARD_SEARCH_KEY,
    BOOLEAN,
    DATE,
    TIMESTAMP,
    LONG,
    STRING,
    select_fields,
    build_schema,
)
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Outputs
from fareloom.streaming.job import UpsertStreamJob
from fareloom.streaming.live_table import LiveTable


class AwardMatchingJob(UpsertStreamJob):
    """Track whether the extractor replied to each loaded page within the deadline.

    A stream-stream outer join would delay an unanswered page until the watermark passes and then
    drop its late reply. Instead, both streams are aggregated into one state row per ``fetch_id``:
    a page is emitted immediately as unanswered and updated whenever its reply arrives.
    """

    name = "award_matching"
    reads = {
        "award_pages": AWARD_PAGES_SCHEMA,
        "award_replies": select_fields(AWARD_REPLIES_SCHEMA, "fetch_id", "replied_at"),
    }
    depends_on = ("min_page_chars",)

    def __init__(
        self,
        outputs: Outputs,
        settings: Settings = DEFAULTS,
        deadline: dt.timedelta = dt.timedelta(hours=1),
    ):
        super().__init__(outputs, settings, deadline=deadline)
        self.deadline_micros = deadline // dt.timedelta(microseconds=1)
        schema = build_schema(
            fetch_id=LONG,
            run_id=LONG,
            destination=STRING,
            flight_date=DATE,
            fetched_at=TIMESTAMP,
            answered=BOOLEAN,
            replied_at=TIMESTAMP,
        )
        self.table = LiveTable(outputs, self.name, schema, ["fetch_id"])

    def changes(self, pages_df: DataFrame, replies_df: DataFrame) -> DataFrame:
        page_struct = F.struct(*AWARD_SEARCH_KEY, "fetched_at").alias("page")
        delay_micros = F.unix_micros("replied_at") - F.unix_micros("page.fetched_at")
        is_answered = F.coalesce(
            delay_micros.between(0, self.deadline_micros), F.lit(False)
        )
        return (
            pages_df.where(is_page_loaded(self.settings))
            .select("fetch_id", page_struct)
            .unionByName(
                replies_df.select("fetch_id", "replied_at"), allowMissingColumns=True
            )
            .groupBy("fetch_id")
            .agg(F.max("page").alias("page"), F.max("replied_at").alias("replied_at"))
            .dropna(subset="page")
            .select(
                "fetch_id",
                "page.*",
                is_answered.alias("answered"),
                F.when(is_answered, F.col("replied_at")).alias("replied_at"),
            )
        )
