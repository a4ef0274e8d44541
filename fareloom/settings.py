"""Shared job settings, including the rules for filtering flights and selecting trips."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Business rules shared by all jobs.

    Attributes:
        trip_lengths: Allowed days between the outbound and return flight. A list, not a range.
        max_duration_hrs: Exclusive upper bound on flight duration.
        max_stops: Maximum stops per flight, or None for no limit.
        max_attempts: Maximum fetch attempts considered per search; later ones are ignored.
        retry_failed: Whether to reprocess a search with only failures when a new response arrives.
        budget_carriers: Carriers excluded from the second report variant.
        trips_per_city: Rows per city in the report.
        trips_per_run: Rows in a run's list of cheapest trips.
        award_deals_per_run: Rows in a run's list of best award deals.
        min_page_chars: Award pages shorter than this are treated as failed loads.
        max_page_chars: Input size limit of the extractor that receives the cleaned pages.
        fare_search_url: Base URL for report links.
        award_search_url: Base URL for award search links.
        runs_per_folder: Number of consecutive run IDs whose results share files. A changed run's
            files are rewritten in full, so lower values rewrite less but create more small files.
        notice_edited_legs: Whether change detection hashes entire leg rows rather than just their
            IDs. Only needed if stored legs are updated in place.
        max_plain_legs: If a fare search exports more legs than this in one batch, the part files
            it appends to its CSV datasets are gzipped. None disables compression. Run folders are
            never compressed.
    """

    trip_lengths: tuple[int, ...] = (3, 4, 5, 6)
    max_duration_hrs: float = 10.0
    max_stops: int | None = 1
    max_attempts: int = 3
    retry_failed: bool = False
    budget_carriers: tuple[str, ...] = ("Frontier", "Spirit")
    trips_per_city: int = 5
    trips_per_run: int = 20
    award_deals_per_run: int = 10
    min_page_chars: int = 5_000
    max_page_chars: int = 100_000
    fare_search_url: str = "https://fares.example/search"
    award_search_url: str = "https://awards.example/booking/search"
    runs_per_folder: int = 64
    notice_edited_legs: bool = False
    max_plain_legs: int | None = 1_000_000

    def __post_init__(self) -> None:
        lengths = tuple(sorted(set(self.trip_lengths)))
        if not lengths or lengths[0] < 1:
            raise ValueError(
                f"trip_lengths must be one or more positive days, got {lengths}"
            )
        if self.runs_per_folder < 1:
            raise ValueError(
                f"runs_per_folder must be positive, got {self.runs_per_folder}"
            )
        object.__setattr__(self, "trip_lengths", lengths)
        object.__setattr__(self, "budget_carriers", tuple(self.budget_carriers))

    @property
    def longest_trip(self) -> int:
        """Maximum trip length in days, i.e. how far past a date range a return flight can fall."""
        return self.trip_lengths[-1]


DEFAULTS = Settings()
