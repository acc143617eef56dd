"""Feed definitions: raw column names, their clean names and repair settings.

Each feed is a panel of cumulative (and for cases, daily) counters keyed by
report day and, except for the national series, a location code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto its cleaned table."""

    name: str  # endpoint name used by the paged API
    table: str  # landed fallback table
    date_col: str  # raw report-day column
    code_col: str | None  # raw location column; None for the national series
    measures: tuple[tuple[str, str], ...]  # (raw column, clean column)
    fill_limit: int  # how many following rows a value may be carried into

    @property
    def raw_columns(self) -> list[str]:
        cols = [self.date_col] + ([self.code_col] if self.code_col else [])
        return cols + [raw for raw, _ in self.measures]

    @property
    def clean_measures(self) -> list[str]:
        return [clean for _, clean in self.measures]

    @property
    def rename_map(self) -> dict[str, str]:
        mapping = {self.date_col: "report_date"}
        if self.code_col:
            mapping[self.code_col] = "state_code"
        mapping.update(dict(self.measures))
        return mapping


# Cases and deaths by location: two cumulative/daily pairs.
CASES = FeedSpec(
    name="cases",
    table="case_reports",
    date_col="submission_date",
    code_col="state",
    measures=(
        ("tot_cases", "total_cases"),
        ("new_case", "new_cases"),
        ("tot_death", "total_deaths"),
        ("new_death", "new_deaths"),
    ),
    fill_limit=3,
)

# Vaccinations by location: six cumulative counters.
VAX_STATE = FeedSpec(
    name="vax_state",
    table="vax_state_reports",
    date_col="date",
    code_col="location",
    measures=(
        ("administered_cum", "doses_administered"),
        ("series_complete_cum", "fully_vaccinated"),
        ("booster_cum", "boosters"),
        ("administered_janssen", "doses_janssen"),
        ("administered_moderna", "doses_moderna"),
        ("administered_pfizer", "doses_pfizer"),
    ),
    fill_limit=7,
)

# National vaccination series: one row per day, no location.
VAX_NATIONAL = FeedSpec(
    name="vax_national",
    table="vax_national_reports",
    date_col="date",
    code_col=None,
    measures=(
        ("administered_cum", "doses_administered"),
        ("series_complete_cum", "fully_vaccinated"),
        ("booster_cum", "boosters"),
    ),
    fill_limit=7,
)

FEEDS: tuple[FeedSpec, ...] = (CASES, VAX_STATE, VAX_NATIONAL)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Case pairs whose daily value can be derived from the cumulative one.
CASE_IMPUTE_PAIRS = (("total_cases", "new_cases"), ("total_deaths", "new_deaths"))
CASE_FILLED = ("total_cases", "total_deaths")


def all_raw_columns() -> list[str]:
    """Union of raw columns over all feeds, in feed order, without repeats."""
    seen: list[str] = []
    for feed in FEEDS:
        for c in feed.raw_columns:
            if c not in seen:
                seen.append(c)
    return seen
