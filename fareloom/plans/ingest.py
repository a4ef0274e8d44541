"""Jobs that normalize landed responses into legs and report data quality and fetch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import offers, responses
from fareloom.schemas import SEARCH_KEY
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import JSON, Inputs, Outputs
from fareloom.sources.landing import read_landed_responses

OFFER_KEY = ("response_id", "offer_seq")
PARSED_COLUMNS = ("duration_hrs", "price", "stops")


def _load_parsed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped_responses = responses.deduplicate_responses(
        Inputs(spark, data_dir).responses
    )
    return offers.parse_offers(offers.project_offers(deduped_responses))


def _load_selected_responses(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return responses.select_first_successful_responses(
        Inputs(spark, data_dir).responses, settings
    )


def _select_raw_columns(raw_offers: DataFrame) -> DataFrame:
    rename_map = {f"{name}_text": name for name in ("duration", "stops", "price")}
    columns = [
        *OFFER_KEY,
        *SEARCH_KEY,
        "attempt",
        *offers.PROVIDER_FIELD_MAPPING.values(),
    ]
    return raw_offers.select(*columns).withColumnsRenamed(rename_map)


def _select_parsed_columns(parsed_offers: DataFrame) -> DataFrame:
    return offers.round_durations(parsed_offers).select(*OFFER_KEY, *PARSED_COLUMNS)


def normalize_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Normalize the landed responses into legs and publish them."""
    inputs = Inputs(spark, data_dir)
    legs = offers.normalize_offers(inputs.responses, inputs.destinations, settings)
    return Outputs(spark, output_dir).publish("normalized_legs", legs).read()


def scan_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write responses as JSON Lines and read back the raw offers, quarantining corrupt records."""
    outputs = Outputs(spark, output_dir)
    json_dataset = outputs.publish(
        "landed_responses", Inputs(spark, data_dir).responses, file_format=JSON
    )
    landed = read_landed_responses(spark, json_dataset.path)
    outputs.publish("unreadable_responses", landed.unreadable)
    return _select_raw_columns(
        offers.project_offers(responses.deduplicate_responses(landed.responses))
    )


def first_successful_attempt(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first successful attempt, if any, for each search with a response."""
    return responses.get_first_successful_attempts(
        Inputs(spark, data_dir).responses, settings
    )


def normalize_offer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the duration, price and stops of each raw offer into numeric columns."""
    return _select_parsed_columns(_load_parsed_offers(spark, data_dir))


def rank_by_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each run's raw offers under the duration limit by ascending price."""
    filtered_offers = offers.filter_max_duration(
        _load_parsed_offers(spark, data_dir), settings
    )
    offer_columns = [*OFFER_KEY, "price", "duration_hrs"]
    ranked_offers = offers.rank_by_price(
        offers.round_durations(filtered_offers).select("run_id", *offer_columns)
    )
    return ranked_offers.select("run_id", "position", *offer_columns)


def search_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the usable leg count and lowest fare for each search with a response."""
    inputs = Inputs(spark, data_dir)
    return offers.summarize_searches(inputs.responses, inputs.destinations, settings)


def offer_rejection_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine the offers dropped during normalization and count offers by run and outcome."""
    inputs = Inputs(spark, data_dir)
    dropped_offers = offers.find_dropped_offers(
        inputs.responses, inputs.destinations, settings
    )
    quarantine = Outputs(spark, output_dir).publish("dropped_offers", dropped_offers)
    return offers.count_offers_by_outcome(inputs.responses, quarantine.read())


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response counts and success rate by destination and attempt number."""
    return responses.compute_retry_yield(Inputs(spark, data_dir).responses)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed fetches within each run."""
    return responses.find_failure_streaks(Inputs(spark, data_dir).responses)


def project_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw offers with provider fields mapped to internal column names."""
    deduped_responses = responses.deduplicate_responses(
        Inputs(spark, data_dir).responses
    )
    return _select_raw_columns(offers.project_offers(deduped_responses))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's duration text and parsed, unrounded hours."""
    return _load_parsed_offers(spark, data_dir).select(
        *OFFER_KEY, "duration_text", "duration_hrs"
    )


def round_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's duration text and hours, rounded to the precision stored on legs."""
    return offers.round_durations(normalize_durations(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price text and parsed amount."""
    return _load_parsed_offers(spark, data_dir).select(
        *OFFER_KEY, "price_text", "price"
    )


def normalize_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's stops text and parsed stop count."""
    return _load_parsed_offers(spark, data_dir).select(
        *OFFER_KEY, "stops_text", "stops"
    )


def drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers whose parsed duration and price are both non-null."""
    return _select_parsed_columns(
        offers.drop_unparsed(_load_parsed_offers(spark, data_dir))
    )


def filter_max_duration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offers under the duration limit."""
    return _select_parsed_columns(
        offers.filter_max_duration(_load_parsed_offers(spark, data_dir), settings)
    )


def filter_max_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offers within the stop limit."""
    return _select_parsed_columns(
        offers.filter_max_stops(_load_parsed_offers(spark, data_dir), settings)
    )


def dedup_raw_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the raw offers in each search's selected response."""
    raw_offers = offers.project_offers(
        _load_selected_responses(spark, data_dir, settings)
    )
    return _select_raw_columns(offers.dedup_raw_offers(raw_offers))


def dedup_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the offer filters and both deduplication steps, keeping unknown destinations."""
    return _select_parsed_columns(
        offers.filter_usable_offers(
            _load_selected_responses(spark, data_dir, settings), settings
        )
    )


def project_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the normalized legs with their source response IDs, without writing output."""
    destinations = Inputs(spark, data_dir).destinations
    return offers.build_legs(
        _load_selected_responses(spark, data_dir, settings), destinations, settings
    )
