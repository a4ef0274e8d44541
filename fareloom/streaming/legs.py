"""Streaming jobs for flight legs.

Each job pre-aggregates legs map-side, so a search or observation contributes only a few rows to
the shuffle regardless of how many legs it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.legs import filter_valid_directions, filter_priced_legs
from fareloom.operators.markets import OBSERVATION_KEY, is_price_drop
from fareloom.operators.offers import leg_summary_aggregates
from fareloom.operators.report import top_n_per_city
from fareloom.operators.trips import pair_legs
from fareloom.schemas import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    MARKET,
    MARKET_KEY_SCHEMA,
    SEARCH_KEY,
    SEARCH_KEY_SCHEMA,
    STORED_LEGS_SCHEMA,
    STRING,
    select_fields,
    build_schema,
)
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Outputs
from fareloom.streaming.job import UpsertStreamJob
from fareloom.streaming.live_table import LiveTable
from fareloom.streaming.state import local_min_per_key, running_min_per_key


class SearchSummariesJob(UpsertStreamJob):
    """Maintain the leg count and best fare for each search."""

    name = "search_summaries"
    reads = {
        "stored_legs": select_fields(
            STORED_LEGS_SCHEMA, "leg_id", *SEARCH_KEY, "price", "airline", "saved_at"
        )
    }

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        schema = build_schema(
            SEARCH_KEY_SCHEMA,
            leg_count=LONG,
            best_price=LONG,
            best_airline=STRING,
            last_saved_at=TIMESTAMP,
        )
        self.table = LiveTable(outputs, self.name, schema, SEARCH_KEY)

    def changes(self, legs_df: DataFrame) -> DataFrame:
        last_saved_at = F.max("saved_at").alias("last_saved_at")
        return legs_df.groupBy(*SEARCH_KEY).agg(
            *leg_summary_aggregates("leg_id"), last_saved_at
        )


class CityDealsJob(UpsertStreamJob):
    """Maintain the cheapest trips per city for each run.

    A run's state holds the best leg of each search, so its size is bounded by the run's airports
    and dates. Legs are paired and ranked again only for runs in which a best leg changed.
    """

    name = "city_deals"
    reads = {
        "stored_legs": select_fields(
            STORED_LEGS_SCHEMA, "leg_id", *SEARCH_KEY, "price", "city_name"
        )
    }
    depends_on = ("trip_lengths", "trips_per_city")

    def __init__(self, outputs: Outputs, settings: Settings = DEFAULTS):
        super().__init__(outputs, settings)
        schema = build_schema(
            run_id=LONG,
            city_name=STRING,
            rank=INT,
            destination=STRING,
            depart_date=DATE,
            return_date=DATE,
            trip_days=INT,
            total_price=LONG,
        )
        self.table = LiveTable(outputs, self.name, schema, ["run_id"])

    def changes(self, legs_df: DataFrame) -> DataFrame:
        candidates_df = filter_valid_directions(legs_df).select(
            *SEARCH_KEY, "price", "leg_id", "city_name"
        )
        return running_min_per_key(candidates_df, SEARCH_KEY[:1], SEARCH_KEY[1:])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs_df = pair_legs(batch_df.drop("leg_id"), self.settings.trip_lengths)
        trips_df = pairs_df.withColumnRenamed("outbound_city_name", "city_name")
        self.table.publish(
            top_n_per_city(trips_df, self.settings, ["run_id"]), batch_id
        )


class PriceDropAlertsJob(UpsertStreamJob):
    """Maintain a table of observations where a market's fare dropped by at least ``min_percent``.

    A late leg can create, update or retract an alert, so all observations are kept in state. To
    avoid loading a market's full history at once, its state is split by time ``slot``. Each slot
    has an entry with its own observations. One extra entry holds only the first and last
    observation of every slot, to detect drops ``between`` slots. Each micro-batch rewrites the
    alerts of the entries it updates.

    Most entries hold only one or two rows, so they are hash-sharded into shared state groups:
    ``shards`` groups per slot for within-slot entries, and ``shards`` groups per flight date for
    between-slot entries. Increase ``shards`` if a slot or flight date has many millions of
    observations.
    """

    name = "price_drop_alerts"
    reads = {
        "stored_legs": select_fields(
            STORED_LEGS_SCHEMA, "leg_id", *OBSERVATION_KEY, "price"
        )
    }
    _ENTRY = (*MARKET, "between", "slot")
    _ALERT = build_schema(
        saved_at=TIMESTAMP, fare=LONG, previous_saved_at=TIMESTAMP, previous_fare=LONG
    )

    def __init__(
        self,
        outputs: Outputs,
        min_percent: int = 10,
        slot: dt.timedelta = dt.timedelta(days=1),
        shards: int = 16,
    ):
        super().__init__(outputs, min_percent=min_percent, slot=slot, shards=shards)
        self.min_percent = min_percent
        self.shards = shards
        self.slot_micros = slot // dt.timedelta(microseconds=1)
        schema = build_schema(
            MARKET_KEY_SCHEMA, self._ALERT, between=BOOLEAN, slot=LONG
        )
        self.table = LiveTable(outputs, self.name, schema, self._ENTRY)

    def changes(self, legs_df: DataFrame) -> DataFrame:
        def build_candidate(
            between_slots: bool, slot: Column, position: Column, precedence: Column
        ) -> Column:
            entry_cols = F.lit(between_slots).alias("between"), slot.alias("slot")
            return F.struct(
                *entry_cols, position.alias("place"), precedence.alias("precedence")
            )

        prices_df = filter_priced_legs(legs_df).select(
            *MARKET, F.unix_micros("saved_at").alias("micros"), "price"
        )
        micros = F.col("micros")
        slot = self._slot_of(micros)
        placeholder_slot = F.lit(0).cast("long")
        within_slot = build_candidate(False, slot, micros, micros)
        slot_first = build_candidate(True, placeholder_slot, 2 * slot, micros)
        slot_last = build_candidate(True, placeholder_slot, 2 * slot + 1, -micros)
        candidates_df = local_min_per_key(prices_df, [*MARKET, "micros"]).select(
            *MARKET,
            F.inline(F.array(within_slot, slot_first, slot_last)),
            micros,
            "price",
        )
        period = F.when(F.col("between"), F.unix_date("flight_date")).otherwise(
            F.col("slot")
        )
        shard = F.pmod(
            F.xxhash64("origin", "destination", "direction"), F.lit(self.shards)
        )
        return running_min_per_key(
            candidates_df, self._ENTRY, ["place"], [F.col("between"), period, shard]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        entry_window = Window.partitionBy(*self._ENTRY).orderBy("place")
        micros = F.col("micros")
        prev_micros = F.col("before")
        lagged_df = batch_df.withColumn(
            "before", F.lag(micros).over(entry_window)
        ).withColumns(
            {
                "saved_at": F.timestamp_micros(micros),
                "fare": F.col("price"),
                "previous_saved_at": F.timestamp_micros(prev_micros),
                "previous_fare": F.lag("price").over(entry_window),
            }
        )
        is_consecutive = F.col("between") == (
            self._slot_of(micros) != self._slot_of(prev_micros)
        )
        # An entry's first row is never an alert. Emit it as a tombstone to retract earlier alerts.
        alert_cols = [
            F.when(prev_micros.isNotNull(), F.col(name)).alias(name)
            for name in self._ALERT.names
        ]
        alerts_df = lagged_df.where(
            prev_micros.isNull() | (is_consecutive & is_price_drop(self.min_percent))
        )
        self.table.publish(alerts_df.select(*self._ENTRY, *alert_cols), batch_id)

    def result(self) -> DataFrame:
        return self.table.current().select(*MARKET, *self._ALERT.names)

    def _slot_of(self, micros: Column) -> Column:
        return F.floor(micros / self.slot_micros)
