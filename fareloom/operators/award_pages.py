"""Validate and clean fetched award pages, and extract flights from their HTML."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareloom.functions import html
from fareloom.operators.responses import is_within_attempt_limit
from fareloom.schemas import AWARD_FLIGHT_SCHEMA, AWARD_SEARCH_KEY
from fareloom.settings import DEFAULTS, Settings

PAGE_LOAD_FAILED = "page_load_failed"


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages or replies by ``fetch_id``."""
    return df.dropDuplicates(["fetch_id"])


def _html_length() -> Column:
    return F.coalesce(F.length("html"), F.lit(0)).cast("long")


def is_page_loaded(settings: Settings) -> Column:
    """Check that a page is long enough to rule out an error or loading screen."""
    return _html_length() >= settings.min_page_chars


def validate_pages(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each page's length and validation result without shuffling the HTML."""
    validated = pages.select(
        "fetch_id",
        *AWARD_SEARCH_KEY,
        "attempt",
        _html_length().alias("html_chars"),
        is_page_loaded(settings).alias("is_valid"),
    )
    return validated.distinct().withColumn(
        "error_text", F.when(~F.col("is_valid"), PAGE_LOAD_FAILED)
    )


def select_earliest_usable_pages(
    pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each fetched award search with the ``fetch_id`` of its earliest usable page, or null.

    A page of exactly the minimum length warrants a retry, so it is only usable on the final attempt.
    """
    margin = (F.col("attempt") < settings.max_attempts).cast("int")
    is_usable = is_within_attempt_limit(settings) & (
        _html_length() >= settings.min_page_chars + margin
    )
    sort_key = F.when(is_usable, F.struct("attempt", "fetch_id"))
    # Spark sorts the rows to compute the minimum struct, so drop the HTML column first.
    candidates = pages.select(*AWARD_SEARCH_KEY, sort_key.alias("placing"))
    return candidates.groupBy(*AWARD_SEARCH_KEY).agg(
        F.min("placing")["fetch_id"].alias("fetch_id")
    )


def _get_fetched_pages(pages: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_fetches(
        pages.dropna(subset="html").select("fetch_id", *columns, "html")
    )


def clean_pages(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Minify pages for the external extractor and truncate them to its input limit."""
    minified = _get_fetched_pages(pages).withColumn(
        "text", html.shrink_page(F.col("html"))
    )
    return minified.select(
        "fetch_id",
        F.substring("text", 1, settings.max_page_chars).alias("cleaned"),
        (F.length("text") > settings.max_page_chars).alias("was_cut"),
    )


def _parse_elements(pages: DataFrame) -> DataFrame:
    """Parse each page into HTML fragments (``pieces``) and block ``elements``.

    Each element records its fragment range, ``depth`` and ``parent``. A closing tag matches the
    opening tag with the same name and nesting level. An unclosed element ends at the next tag with
    the same name, or where its parent ends. Every window is scoped to a single page and reuses the
    partitioning from deduplication.
    """

    def page_window(*partition_cols: str) -> WindowSpec:
        return Window.partitionBy("fetch_id", *partition_cols).orderBy("start")

    is_opening, start = F.col("opens"), F.col("start")
    depth_delta = F.when(is_opening, 1).otherwise(-1)
    pair_window = page_window("name", "level")
    end = F.when(
        is_opening & ~F.lead(is_opening).over(pair_window),
        F.lead(start).over(pair_window),
    )
    is_matched_close = ~is_opening & F.lag(is_opening).over(pair_window)
    tags = (
        _get_fetched_pages(pages, *AWARD_SEARCH_KEY)
        .withColumn(
            "pieces", html.split_at_block_tags(html.simplify_html(F.col("html")))
        )
        .select(
            "fetch_id",
            *AWARD_SEARCH_KEY,
            F.posexplode_outer("pieces").alias("start", "piece"),
        )
        .withColumns(html.parse_leading_tag(F.col("piece")))
        .withColumn(
            "level",
            F.sum(depth_delta).over(page_window("name")) - is_opening.cast("int"),
        )
        .withColumn("next_alike", F.lead(start).over(page_window("name")))
        .withColumns({"end": end, "paired": end.isNotNull() | is_matched_close})
        .withColumn(
            "inside",
            F.sum(F.when(F.col("paired"), depth_delta).otherwise(0)).over(
                page_window()
            ),
        )
    )
    # Emit each closed element twice: at its own depth, and one level deeper as its children's parent.
    is_closed = F.isnotnull("end")
    is_parent = F.col("is_parent")
    parent = F.last(F.when(is_parent, F.struct("start", "end")), True).over(
        page_window("depth")
    )
    element = F.struct(
        "tag",
        "name",
        "depth",
        F.col("parent.start").alias("parent"),
        "start",
        F.coalesce("end", F.least("next_alike", "parent.end")).alias("end"),
    )
    return (
        tags.withColumn(
            "is_parent", F.explode(F.array_distinct(F.array(F.lit(False), is_closed)))
        )
        .withColumn("depth", F.col("inside") - (is_closed & ~is_parent).cast("int"))
        .withColumn("parent", parent)
        .where(~is_parent)
        .groupBy("fetch_id", *AWARD_SEARCH_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"].alias(
                "pieces"
            ),
            F.collect_list(F.when(is_opening & F.isnotnull("tag"), element)).alias(
                "elements"
            ),
        )
    )


def _extract_candidate_blocks(pages: DataFrame) -> DataFrame:
    """Return block elements containing any flight field, with the extracted fields and their count."""
    fragment_count = F.col("end") - F.col("start")
    field_count = reduce(
        add, [F.col(name).isNotNull().cast("int") for name in AWARD_FLIGHT_SCHEMA.names]
    )
    return (
        _parse_elements(pages)
        .select("fetch_id", *AWARD_SEARCH_KEY, "pieces", F.inline("elements"))
        .withColumn("end", F.coalesce("end", F.size("pieces")))
        .withColumn(
            "block",
            F.array_join(F.slice("pieces", F.col("start") + 1, fragment_count), ""),
        )
        .withColumn("block", F.format_string("%s</%s>", "block", "name"))
        .withColumn("text", F.trim(html.strip_tags(F.col("block"))))
        .withColumn("gist", html.extract_digit_context(F.col("text")))
        # A single column evaluates each regex match once; ``inline`` keeps filters from re-evaluating it.
        .withColumn(
            "details",
            html.extract_flight_details(F.col("block"), F.col("text"), F.col("gist")),
        )
        .select("*", F.inline(F.array("details")))
        .withColumns({"shown": field_count, "is_leaf": fragment_count == 1})
        .where(F.col("shown") > 0)
    )


def _is_definite_flight() -> Column:
    """Check whether a block qualifies as a flight independently of its siblings.

    The block must contain a price and one other field, or any three fields. Prose or the combined
    items of a menu can match by chance, so it also needs a flight number, fewer unrelated words than
    fields, or more fields than such false positives contain.
    """
    field_count = F.col("shown")
    has_min_fields = field_count >= F.when(F.isnotnull("miles_cost"), 2).otherwise(3)
    has_many_fields = field_count >= F.when(F.col("is_leaf"), 3).otherwise(5)
    has_few_other_words = html.count_non_flight_words(F.col("text")) < field_count
    return has_min_fields & (
        F.isnotnull("flight_numbers") | has_many_fields | has_few_other_words
    )


def parse_page_blocks(pages: DataFrame) -> DataFrame:
    """Extract blocks containing flight fields from each full page, without layout-specific rules.

    Every block element is a candidate. A definite flight also qualifies its siblings with the same
    tag and class, however few fields they have. Overlaps are resolved in favour of the tag and depth
    whose definite flights have prices and the most fields, because a wrapper yields only its first
    flight and a child of a flight yields only some fields. Non-overlapping blocks are all kept.

    Flights get an ``offer_seq`` in page order. Other blocks get a rejection reason in ``refusal``:
    ``no_flight_layout`` if no matching sibling is a definite flight, otherwise ``only_clock_times``.
    """
    sibling_window = Window.partitionBy("fetch_id", "parent", "tag")
    layout_window = Window.partitionBy("fetch_id", "name", "depth")
    is_definite = F.col("clear")
    time_field_count = F.isnotnull("departure_time").cast("int") + F.isnotnull(
        "arrival_time"
    ).cast("int")
    rejection_reason = F.when(
        ~F.max(is_definite).over(sibling_window), "no_flight_layout"
    ).when(F.col("shown") == time_field_count, "only_clock_times")
    ranking_cols = {
        "unpriced": ~F.max(is_definite & F.isnotnull("miles_cost")).over(layout_window),
        "clear_lack": -F.sum(is_definite.cast("int") * F.col("shown")).over(
            layout_window
        ),
        "lack": -F.sum("shown").over(layout_window),
        "count": F.count_if(is_definite).over(layout_window),
    }
    sort_keys = [
        F.isnotnull("refusal").alias("refused"),
        *ranking_cols,
        (-F.col("depth")).alias("height"),
    ]
    block_cols = ["start", "end", "parent", "tag", "clear", "shown", "text"]
    scored_blocks = (
        _extract_candidate_blocks(pages)
        .withColumn("clear", _is_definite_flight())
        .withColumns({"refusal": rejection_reason, **ranking_cols})
        .withColumn(
            "block", F.struct(*sort_keys, *block_cols, *AWARD_FLIGHT_SCHEMA.names)
        )
    )

    def append_if_disjoint(acc: Column, block: Column) -> Column:
        has_overlap = F.exists(
            acc,
            lambda other: (other["start"] < block["end"])
            & (block["start"] < other["end"]),
        )
        return F.when(has_overlap, acc).otherwise(F.array_append(acc, block))

    is_flight = F.isnull("refusal")
    offer_seq = (
        F.count_if(is_flight).over(Window.partitionBy("fetch_id").orderBy("start")) - 1
    )
    return (
        scored_blocks.groupBy("fetch_id", *AWARD_SEARCH_KEY)
        .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
        .select(
            "*",
            F.inline(
                F.aggregate("blocks", F.slice("blocks", 1, 0), append_if_disjoint)
            ),
        )
        # Recompute, since a wrapper dropped in favour of its children no longer qualifies its siblings.
        .withColumn("refusal", rejection_reason)
        .withColumn("offer_seq", F.when(is_flight, offer_seq))
        .select(
            "fetch_id",
            "offer_seq",
            *AWARD_SEARCH_KEY,
            *AWARD_FLIGHT_SCHEMA.names,
            "text",
            "refusal",
        )
    )


def filter_flight_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the rows of :func:`parse_page_blocks` that were classified as flights."""
    return blocks.where(F.isnull("refusal")).drop("text", "refusal")


def extract_flights(pages: DataFrame) -> DataFrame:
    """Extract the flights from each full page without using the external extractor."""
    return filter_flight_blocks(parse_page_blocks(pages))


def compare_with_replies(flights: DataFrame, reply_offers: DataFrame) -> DataFrame:
    """Add ``reply_agrees``: whether the extractor also returned the flight, or null if it returned none.

    Only fields populated by the extractor are compared, ignoring spaces and separators.
    """

    def matches_flight(offer: Column) -> Column:
        def normalize(value: Column) -> Column:
            return F.translate(value.cast("string"), " /", "")

        field_matches = [
            (F.coalesce(normalize(offer[name]), F.lit("")) == "")
            | normalize(offer[name]).eqNullSafe(normalize(F.col(name)))
            for name in AWARD_FLIGHT_SCHEMA.names
        ]
        return reduce(and_, field_matches)

    # Each collected array is bounded by the offers in a single reply.
    offers_by_fetch = (
        reply_offers.dropna(how="all", subset=AWARD_FLIGHT_SCHEMA.names)
        .groupBy("fetch_id")
        .agg(F.collect_list(F.struct(*AWARD_FLIGHT_SCHEMA.names)).alias("listed"))
    )
    return flights.join(offers_by_fetch, "fetch_id", "left").select(
        *flights.columns, F.exists("listed", matches_flight).alias("reply_agrees")
    )
