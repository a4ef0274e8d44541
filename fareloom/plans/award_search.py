"""Award search jobs for one-way flights priced in miles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators import award_pages, awards, ledger, planning
from fareloom.operators.offers import filter_max_duration
from fareloom.schemas import (
    AWARD_OFFERS_SCHEMA,
    AWARD_SEARCH_KEY,
    DATE,
    LEDGER_SCHEMA,
    LONG,
    NEW_AWARD_OFFERS_SCHEMA,
    STRING,
    build_schema,
)
from fareloom.session import checkpoint, materialize_to_parquet
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import CSV, Inputs, Outputs
from fareloom.sources.merged import sync_stored_rows

OUTCOME_SCHEMA = build_schema(
    fetch_id=LONG, outcome=STRING, offer_count=LONG, kept_count=LONG, best_miles=LONG
)
FAILED_PAGES_SCHEMA = build_schema(
    run_id=LONG, destination=STRING, flight_date=DATE, error_text=STRING
)
MERGED_OFFERS_SCHEMA = build_schema(
    build_schema(source=STRING, source_id=LONG, offer_seq=LONG), AWARD_OFFERS_SCHEMA
)


class AwardStore:
    """Manages the award offer, failure and ledger tables in an output directory."""

    def __init__(
        self, inputs: Inputs, outputs: Outputs, settings: Settings = DEFAULTS
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self.extracted = outputs.dataset("award_offers", NEW_AWARD_OFFERS_SCHEMA)
        self.failures = outputs.dataset("failed_award_searches", FAILED_PAGES_SCHEMA)
        self.handled = outputs.dataset(
            "award_ledger", build_schema(LEDGER_SCHEMA, OUTCOME_SCHEMA)
        )

    def needed(self) -> DataFrame:
        """Return the pending award searches with their search URLs."""
        inputs = self.inputs
        completed_df = inputs.ledger.unionByName(
            self.handled.read().select(*LEDGER_SCHEMA.names)
        )
        return planning.build_award_links(
            inputs.runs, inputs.destinations, completed_df, self.settings
        )

    def offers(self) -> DataFrame:
        """Return the extracted offers for completed searches."""
        return self.extracted.read().join(self.handled.read(), "fetch_id", "left_semi")

    def ingest(self) -> None:
        """Process pending searches that have a fetched page, writing the ledger last as cash ingestion does."""
        inputs, settings = self.inputs, self.settings
        pages_df = ledger.with_sort_merge_hint(
            award_pages.select_earliest_usable_pages(inputs.award_pages, settings)
        )
        pending_df = materialize_to_parquet(
            pages_df.join(self.needed().drop("link"), list(AWARD_SEARCH_KEY))
        )
        if pending_df.isEmpty():
            return
        offers_df = awards.explode_offer_json(inputs.award_replies, pending_df)
        self.extracted.append_missing(offers_df, ["fetch_id"])
        failed_df = pending_df.where(F.isnull("fetch_id"))
        error_text = F.lit(award_pages.PAGE_LOAD_FAILED)
        self.failures.append_missing(
            failed_df.withColumn("error_text", error_text), AWARD_SEARCH_KEY
        )
        self.handled.append(
            awards.build_award_outcomes(pending_df, self.extracted.read(), settings)
        )

    def as_stored(self, offers: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Convert extracted ``offers`` to the schema of ``stored_df``, continuing its ID sequence."""
        return awards.as_stored(
            offers, self.inputs.award_replies, self.inputs.runs, stored_df
        )

    def hand_over(self) -> None:
        """Append new offers and ledger entries to the input tables, making them visible to all jobs.

        Idempotent: existing rows are skipped.
        """
        inputs = self.inputs
        if not self.handled.exists():
            return
        reply_times_df = inputs.award_replies.select(
            "fetch_id", F.col("replied_at").alias("saved_at")
        )
        reply_key = [*AWARD_SEARCH_KEY, "saved_at"]
        timestamped_df = self.offers().join(reply_times_df.distinct(), "fetch_id")
        missing_df = timestamped_df.join(
            inputs.award_offers.select(*reply_key).distinct(), reply_key, "left_anti"
        )
        new_offers_df = self.as_stored(missing_df.drop("saved_at"), inputs.award_offers)
        inputs.append("award_offers", new_offers_df.select(*AWARD_OFFERS_SCHEMA.names))
        new_entries_df = (
            self.handled.read()
            .select(*LEDGER_SCHEMA.names)
            .subtract(inputs.ledger.distinct())
        )
        inputs.append("progress_keys", new_entries_df)


def award_search_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest offers from the award runs' fetched pages and return the outcome of each search.

    Writes ``award_offers``, ``failed_award_searches``, ``award_ledger``, ``kept_award_offers`` and
    ``award_deals``. Rerunning with the same output directory resumes where the last run stopped.
    """
    outputs = Outputs(spark, output_dir)
    store = AwardStore(Inputs(spark, data_dir), outputs, settings)
    store.ingest()
    offers_df = store.offers()
    order_cols = awards.EXTRACTED_ORDER
    outputs.publish(
        "kept_award_offers", awards.rank_by_miles(offers_df, settings, order_cols)
    )
    outputs.publish("award_deals", awards.award_deals(offers_df, settings, order_cols))
    return store.handled.read().select(*AWARD_SEARCH_KEY, *OUTCOME_SCHEMA.names)


def merge_award_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge newly extracted award offers with the stored ones and rank each run's deals across both.

    The output ``award_offers.parquet`` contains exactly the merged rows, so the output directory
    can serve as input to ``award_deals`` and the other award jobs. The merge is idempotent, even
    when the merged table is used as the input.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    store = AwardStore(inputs, outputs, settings)
    store.ingest()
    merged_table = outputs.dataset("award_offers.parquet", MERGED_OFFERS_SCHEMA)
    stored_df = inputs.read_if_there("award_offers", MERGED_OFFERS_SCHEMA)
    sync_stored_rows(merged_table, stored_df, "award_id", "offer_seq")
    already_merged_df = ledger.with_sort_merge_hint(
        merged_table.read().where("source = 'new'")
    )
    existing_df = already_merged_df.withColumnRenamed("source_id", "fetch_id")
    pending_df = ledger.filter_pending_searches(store.handled.read(), inputs.ledger)
    candidates_df = store.extracted.read().join(pending_df, "fetch_id", "left_semi")
    unmerged_df = materialize_to_parquet(
        candidates_df.join(existing_df, list(awards.EXTRACTED_ORDER), "left_anti")
    )
    if not unmerged_df.isEmpty():
        new_offers_df = store.as_stored(unmerged_df, merged_table.read())
        merged_table.append(
            new_offers_df.withColumns(
                {"source": F.lit("new"), "source_id": F.col("fetch_id")}
            )
        )
    return awards.with_deal_rank(merged_table.read(), settings)


def award_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the pending award searches with their search URLs."""
    outputs = Outputs(spark, output_dir)
    pending_df = AwardStore(Inputs(spark, data_dir), outputs, settings).needed()
    return outputs.publish("award_links", pending_df).read()


def page_validity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether each page loaded and write invalid pages to a dead-letter table."""
    validated_df = checkpoint(
        award_pages.validate_pages(Inputs(spark, data_dir).award_pages, settings)
    )
    Outputs(spark, output_dir).publish(
        "invalid_pages", validated_df.where(~F.col("is_valid"))
    )
    return validated_df


def clean_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and truncate page HTML for the external extractor."""
    return award_pages.clean_pages(Inputs(spark, data_dir).award_pages, settings)


def explode_offer_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the extractor's replies into typed offers and report malformed replies."""
    replies_df = Inputs(spark, data_dir).award_replies
    Outputs(spark, output_dir).publish(
        "malformed_replies", awards.find_malformed_replies(replies_df)
    )
    return awards.explode_offer_json(replies_df)


def write_all_and_filtered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export two CSV datasets: all extracted offers, and those under the duration cap."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    extracted_df = awards.explode_offer_json(inputs.award_replies)
    enriched_df = checkpoint(
        awards.enrich_offers(extracted_df, inputs.award_pages, inputs.destinations)
    )
    outputs.publish("award_offers_without_page", enriched_df.where(F.isnull("run_id")))
    matched_df = enriched_df.dropna(subset="run_id")

    def export_csv(name: str, offers: DataFrame) -> DataFrame:
        table = outputs.publish(f"award_offers_{name}_csv", offers, file_format=CSV)
        return table.read().select(F.lit(name).alias("output_name"), "*")

    filtered_df = filter_max_duration(matched_df, settings)
    return export_csv("all", matched_df).union(export_csv("filtered", filtered_df))


def award_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each run's offers under the duration cap, ranked by fewest miles, and return its top deals."""
    ranked_df = awards.rank_by_miles(Inputs(spark, data_dir).award_offers, settings)
    ranked_table = Outputs(spark, output_dir).publish("ranked_award_offers", ranked_df)
    return awards.award_deals(ranked_table.read(), settings)


def award_page_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse flights directly from each page and compare them with the extractor's reply.

    Blocks that contain a flight field but are not valid flights are written to
    ``refused_page_blocks`` with the rejection reason.
    """
    inputs = Inputs(spark, data_dir)
    blocks_df = checkpoint(award_pages.parse_page_blocks(inputs.award_pages))
    rejected_df = blocks_df.dropna(subset="refusal").select(
        "fetch_id", "text", "refusal"
    )
    Outputs(spark, output_dir).publish("refused_page_blocks", rejected_df)
    flights_df = award_pages.filter_flight_blocks(blocks_df)
    reply_offers_df = awards.explode_offer_json(inputs.award_replies)
    return award_pages.compare_with_replies(flights_df, reply_offers_df)


def cash_versus_miles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cents-per-mile value of each search's best award offer."""
    inputs = Inputs(spark, data_dir)
    return awards.compare_cash_and_miles(inputs.award_offers, inputs.legs, settings)


def award_flight_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of available dates and the minimum miles cost per flight number."""
    return awards.summarize_flight_availability(Inputs(spark, data_dir).award_offers)
