"""Frozen settings of the credit-risk cycle.

Every threshold, keyword and date that decides a number lives here, so a run is described by
one object that can be logged and compared. Defaults are the values the programme has used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SeasonCalendar:
    """Which ledger rows count for a season's features and for its outcome.

    A season runs from about mid-September of the previous year to one repayment deadline at the
    end of August. Features are taken "as of" a cutoff day: for the current season the as-of day
    itself (inclusive); for each earlier season the same calendar day that many whole years
    earlier (exclusive), so every season is seen at the same point of its cycle.
    The outcome counts every ledger row up to a horizon per season, inclusive.
    """

    current_season: int = 2017
    as_of: dt.date = dt.date(2017, 5, 1)
    first_season: int = 2014
    last_season: int = 2017
    # Horizon (inclusive) for the final outcome: past seasons, then the current season.
    past_horizon: dt.date = dt.date(2018, 11, 14)
    current_horizon: dt.date = dt.date(2017, 10, 1)

    @property
    def training_seasons(self) -> tuple[int, ...]:
        return tuple(range(self.first_season, self.current_season))

    def horizon(self, season: int) -> dt.date:
        return self.current_horizon if season == self.current_season else self.past_horizon

    def cutoff(self, season: int) -> dt.date:
        """Cutoff day of a season; rows on that day count only for the current season."""
        shift = self.current_season - season
        try:
            return self.as_of.replace(year=self.as_of.year - shift)
        except ValueError:  # 29 February in a non-leap year
            return self.as_of.replace(year=self.as_of.year - shift, day=28)

    @property
    def max_horizon(self) -> dt.date:
        return max(self.past_horizon, self.current_horizon)


@dataclass(frozen=True)
class Keywords:
    """Keyword rules that find product columns in the wide roster (case is ignored).

    A rule given as a tuple of tuples is an OR of ANDs: a column matches when every word of any
    inner tuple occurs in its name.
    """

    maize: tuple[tuple[str, ...], ...] = (("maiz",),)
    fertiliser_gate: tuple[tuple[str, ...], ...] = (("fertil", "maize"),)
    fertiliser_sum: tuple[tuple[str, ...], ...] = (("fertil", "acres"),)
    energy: tuple[tuple[str, ...], ...] = (
        ("solar",), ("energy",), ("skp",), ("sun",), ("ishyi",),
    )

    def rules(self) -> dict[str, tuple[tuple[str, ...], ...]]:
        return {
            "maize": self.maize,
            "fertiliser_gate": self.fertiliser_gate,
            "fertiliser_sum": self.fertiliser_sum,
            "energy": self.energy,
        }


# Transaction types that are repayments by the client (others only move the outcome).
PAYMENT_TYPES: tuple[str, ...] = ("Receipt", "Auditor", "Transfer")
TRANSFER_TYPE = "Transfer"


@dataclass(frozen=True)
class CostPolicy:
    """False-positive : false-negative cost ratio chosen from the training default rate.

    Each band is (upper bound, inclusive?, cost_fp, cost_fn); the last band applies above all.
    """

    bands: tuple[tuple[float, bool, float, float], ...] = (
        (0.1, True, 1.0, 3.0),
        (0.3, False, 1.0, 1.5),
        (0.5, False, 1.0, 1.0),
    )
    above: tuple[float, float] = (3.0, 1.0)


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest sizes, the same for every number of training rows."""

    tune_steps: int = 3
    tune_repeats: int = 3
    tune_trees: int = 100
    pilot_trees: int = 200
    final_trees: int = 500
    max_depth: int = 12
    tuning_sample: int = 30_000
    # A fit on the tuning sample is spread over a task for each so many rows, up to the most tasks.
    rows_per_task: int = 3_750
    fit_tasks: int = 8
    # Forests on up to so many rows are grown in tasks that each hold all of them (about 100 MB).
    rows_in_task: int = 500_000
    mtry_start: int = 1
    mtry_step: float = 1.5
    min_improvement: float = 1e-5
    seed: int = 2017


@dataclass(frozen=True)
class RiskConfig:
    calendar: SeasonCalendar = field(default_factory=SeasonCalendar)
    keywords: Keywords = field(default_factory=Keywords)
    costs: CostPolicy = field(default_factory=CostPolicy)
    forest: ForestSettings = field(default_factory=ForestSettings)
    # A client or group defaults when its repaid percentage, rounded to this many places, is
    # below the threshold.
    default_threshold: float = 100.0
    pct_digits: int = 9
    # Column profiling.
    sparse_share: float = 0.95
    zero_share: float = 0.95
    # Share of rows from which on a set of columns counts as missing together.
    together_share: float = 0.01
    correlation_cutoff: float = 0.9
    complete_warn_share: float = 0.8
    # Training and scoring.
    holdout_share: float = 0.25
    split_seed: int = 42
    sample_seed: int = 7
    auc_floor: float = 0.7
    repaid_override_above: float = 99.5
    repaid_override_factor: float = 0.5
    base_season: int = 2016


DEFAULT = RiskConfig()
