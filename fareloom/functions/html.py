"""Minify fetched HTML pages and extract flight details from HTML fragments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.functions.text import WHITESPACE_PATTERN, extract_first_match

# Matches any whitespace run except a single space, which is by far the most common and needs no fix.
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))"
)

_NUMBER_PATTERN = r"(?<![\w.,:])[0-9][0-9,]*+(?:\.[0-9]++)?"
_TIME_PATTERN = r"(?<![0-9:])[0-2]?[0-9]:[0-5][0-9](?: ?(?i:[ap]m)\b)?(?:\+[0-9])?"
_PLACEHOLDER_PATTERN = r"(?<!\S)(?:[-–—]|(?i:n/a))(?![^\s,.])"
_HOURS_PATTERN = rf"(?i)({_NUMBER_PATTERN}) ?h(?:ours?|rs?)?(?![a-z])"
_MINUTES_PATTERN = r"(?i)(?<![0-9.,:])([0-9]{1,3}) ?m(?:inutes?|ins?)?\b"
_STOPS_PATTERN = r"(?i)(?<![\w.,:])([0-9]) ?(?:stop|change|connection|layover)"
_NONSTOP_PATTERN = r"(?=[nNdD])(?i)\b(?:non-?stop|direct)\b"
_SINGLE_DIGIT_PATTERN = r"> ?([0-9]) ?<"
_MILES_UNIT_PATTERN = r" ?(?:miles?|mi|points|pts)\b"
_MILES_PATTERN = rf"(?i)({_NUMBER_PATTERN}){_MILES_UNIT_PATTERN}"
_THOUSAND_MILES_PATTERN = rf"(?i)({_NUMBER_PATTERN}) ?k{_MILES_UNIT_PATTERN}"
_FLIGHT_NUMBER_PATTERN = (
    r"\b(?:[A-Z]{2,3}|[A-Z][0-9]|[0-9][A-Z]) ?[0-9]{1,4}\b(?![:.,][0-9])"
)
# Allow lowercase only in slash-separated lists; otherwise any short word before a number would match.
_FLIGHT_NUMBERS_PATTERN = rf"(?i:{_FLIGHT_NUMBER_PATTERN}(?: ?/ ?{_FLIGHT_NUMBER_PATTERN})+)|{_FLIGHT_NUMBER_PATTERN}"
# The maximum distance a field extends from one of its digits, excluding thousands separators.
_DIGIT_CONTEXT_PATTERN = "[^0-9]{32}"

# Container tags that may wrap a single flight, a list of flights or an unrelated list.
_BLOCK_TAGS_PATTERN = "(?i:a|article|aside|div|dl|footer|header|li|main|menu|nav|ol|p|section|table|tr|ul)"


def _strip_elements(html: Column, tag: str, flags: str) -> Column:
    # If an element is unclosed, so are all later ones. Matching and preserving the remainder avoids
    # rescanning to the end of the page from every subsequent opening tag.
    closed_pattern = f"[^>]*+>.*?</{tag}>"
    unclosed_pattern = f"(?<=(<{tag}))(.*)"
    return F.regexp_replace(
        html, f"(?{flags})<{tag}(?:{closed_pattern}|{unclosed_pattern})", "$1$2"
    )


def _strip_scripts_and_styles(html: Column, flags: str) -> Column:
    return _strip_elements(_strip_elements(html, "script", flags), "style", flags)


def shrink_page(html: Column) -> Column:
    """Remove closed, lowercase script and style elements and collapse whitespace."""
    return F.regexp_replace(
        _strip_scripts_and_styles(html, "s"), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def simplify_html(html: Column) -> Column:
    """Strip scripts, styles and comments, and reduce opening tags to ``<name.first-class>``."""
    # Case-insensitive matching is several times slower, so a case-sensitive pass removes the bulk first.
    page = _strip_scripts_and_styles(_strip_scripts_and_styles(html, "s"), "si")
    page = F.regexp_replace(
        page, rf"(?s)(?:{WHITESPACE_PATTERN}|<!--.*?(?:-->|$)|&nbsp;|&#160;)++", " "
    )
    opening_tag_pattern = (
        r"""<([a-zA-Z][\w-]*+)(?:[^<>]*? class=["']?([\w-]*+))?[^<>]*+>"""
    )
    return F.regexp_replace(page, opening_tag_pattern, "<$1.$2>")


def split_at_block_tags(page: Column) -> Column:
    """Split :func:`simplify_html` output into fragments before each opening or closing block tag."""
    return F.split(page, rf"(?=<{_BLOCK_TAGS_PATTERN}\.|</{_BLOCK_TAGS_PATTERN} ?>)")


def parse_leading_tag(fragment: Column) -> dict[str, Column]:
    """Return a fragment's lowercased leading ``tag``, its ``name`` and an ``opens`` flag."""
    pattern = rf"\A</?({_BLOCK_TAGS_PATTERN})(?:\.[\w-]*+| ?)>"
    return {
        "tag": F.lower(extract_first_match(fragment, pattern)),
        "name": F.lower(extract_first_match(fragment, pattern, 1)),
        "opens": ~fragment.startswith("</"),
    }


def strip_tags(markup: Column) -> Column:
    """Replace each run of tags in a :func:`simplify_html` fragment with a single space."""
    return F.regexp_replace(markup, r" ?(?:<[^<>]*+> ?)++", " ")


def count_non_flight_words(text: Column) -> Column:
    """Count the words in ``text`` that are not part of any flight field."""
    field_patterns = (
        _TIME_PATTERN,
        _HOURS_PATTERN,
        _MINUTES_PATTERN,
        _STOPS_PATTERN,
        _NONSTOP_PATTERN,
        _MILES_PATTERN,
        _THOUSAND_MILES_PATTERN,
        _FLIGHT_NUMBERS_PATTERN,
    )
    remaining_text = F.regexp_replace(
        text, "|".join(f"(?:{pattern})" for pattern in field_patterns), " "
    )
    return F.regexp_count(remaining_text, F.lit(r"\p{L}{2,}+"))


def extract_digit_context(text: Column) -> Column:
    """Keep the context around digits by removing the middle of long digit-free spans.

    Most of a page is prose, which every field pattern would otherwise have to scan.
    """
    return F.regexp_replace(
        text,
        rf"((?:\A|[0-9],*+){_DIGIT_CONTEXT_PATTERN})[^0-9]*({_DIGIT_CONTEXT_PATTERN})",
        "$1 $2",
    )


def _extract_number(text: Column, pattern: str) -> Column:
    return F.replace(extract_first_match(text, pattern, 1), F.lit(",")).try_cast(
        "double"
    )


def extract_flight_details(
    markup: Column, full_text: Column, text: Column | None = None
) -> Column:
    """Extract the six award flight fields from a block by format and unit, in any order.

    Pass the output of :func:`extract_digit_context` as ``text`` for much faster matching.
    """
    text = full_text if text is None else text
    times = F.regexp_extract_all(text, F.lit(_TIME_PATTERN), 0)
    # Treat a single time as the arrival if it follows a placeholder for the departure.
    is_arrival_only = (F.size(times) == 1) & text.rlike(
        rf"{_PLACEHOLDER_PATTERN}[^0-9]{{0,20}}{_TIME_PATTERN}"
    )
    hours = _extract_number(text, _HOURS_PATTERN)
    minutes = _extract_number(text, _MINUTES_PATTERN)
    duration = F.coalesce(F.round(minutes / 60 + F.coalesce(hours, F.lit(0)), 2), hours)
    stops = F.coalesce(
        extract_first_match(text, _STOPS_PATTERN, 1),
        F.when(full_text.rlike(_NONSTOP_PATTERN), "0"),
        extract_first_match(markup, _SINGLE_DIGIT_PATTERN, 1),
    )
    miles = F.coalesce(
        _extract_number(text, _MILES_PATTERN),
        F.round(_extract_number(text, _THOUSAND_MILES_PATTERN) * 1_000),
    )
    other_fields_pattern = "|".join(
        f"(?:{pattern})"
        for pattern in (_TIME_PATTERN, _HOURS_PATTERN, _STOPS_PATTERN, _MILES_PATTERN)
    )
    remaining_text = F.regexp_replace(text, f"(?=[0-9])(?:{other_fields_pattern})", "|")
    return F.struct(
        F.when(~is_arrival_only, F.get(times, 0)).alias("departure_time"),
        F.get(times, F.when(is_arrival_only, 0).otherwise(1)).alias("arrival_time"),
        duration.alias("duration_hrs"),
        stops.cast("int").alias("num_stops"),
        miles.try_cast("long").alias("miles_cost"),
        extract_first_match(remaining_text, _FLIGHT_NUMBERS_PATTERN).alias(
            "flight_numbers"
        ),
    )
