"""Build policy: every parameter that changes results, in one frozen object.

`as_of` replaces every read of the wall clock, so a rerun on the same tables gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    as_of: dt.date = dt.date(2026, 11, 2)
    allow_observed: bool = False
    # Maximum age in days of an input at the rebalance date.
    max_age_annual: int = 550
    max_age_shares: int = 400
    max_age_quarter: int = 200
    # A fact is usable from filing_date + filing_lag_days.
    filing_lag_days: int = 1
    # Duration bands (days, inclusive) of annual and quarterly flows.
    annual_min_days: int = 330
    annual_max_days: int = 400
    quarter_min_days: int = 65
    quarter_max_days: int = 115
    # Comparable prior period: annual starts/ends 330-400 days earlier, quarters end 335-395 earlier.
    prior_annual_min_days: int = 330
    prior_annual_max_days: int = 400
    prior_quarter_min_days: int = 335
    prior_quarter_max_days: int = 395
    # Sector-neutral z-score: minimum sector size and clip bound.
    min_sector_size: int = 5
    zscore_clip: float = 3.0
    # Pillar weights.
    value_weights: tuple[float, float] = (0.5, 0.5)
    composite_weights: tuple[float, float, float, float] = (0.25, 0.25, 0.25, 0.25)
    # Observation lists: lifetime of an observation window and minimum list size.
    observation_lifetime_days: int = 40
    min_observation_list_size: int = 90
    # Minimum share of requested tickers a refresh must fetch to be written.
    min_refresh_ratio: float = 0.9

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    @property
    def membership_labels(self) -> tuple[str, ...]:
        """Membership labels that may place a ticker in the grid."""
        if self.allow_observed:
            return ("effective", "monthly_observation", "live_observation")
        return ("effective",)


DEFAULT_POLICY = Policy()
