"""Run parameters of the funding planner.

Every constant of the planning method lives here as a default, so a caller can
override any of them per run without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Start of the history window used by the multi-route plan.
DEFAULT_START = dt.date(2025, 1, 1)
# Run date of the bundled tables: the extract ran around noon of this day, so the
# day itself is partial and is left out of the history.
DEFAULT_AS_OF = dt.date(2026, 2, 16)

MIN_OBSERVED_DAYS = 30      # a route needs this many observed days to be forecast
HORIZON_DAYS = 30           # days forecast after the last observed day
REPORT_DAYS = 14            # report rows per route, counted from the run date
CHANGEPOINT_PRIOR_SCALE = 0.03
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8     # share of history in which changepoints are placed
INTERVAL_Z = 1.2816         # two-sided 80% band of a normal distribution

# Rolling-origin backtest: a cutoff every 30 days from the first date while it is
# not after the last one; each fold is scored on the 30 days after its cutoff.
BACKTEST_FIRST_CUTOFF = dt.date(2025, 7, 1)
BACKTEST_LAST_CUTOFF = dt.date(2026, 1, 1)
BACKTEST_STEP_DAYS = 30
BACKTEST_HORIZON_DAYS = 30

# Report notes, in the wording of the published funding report.
NOTE_FRIDAY = "incluye sab + dom"
NOTE_WEEKEND = "cubierto por viernes"


@dataclass(frozen=True)
class PlanParams:
    """Parameters of one planning run."""

    start: dt.date = DEFAULT_START
    as_of: dt.date = DEFAULT_AS_OF
    min_days: int = MIN_OBSERVED_DAYS
    horizon: int = HORIZON_DAYS
    report_days: int = REPORT_DAYS
    holiday_mode: str = "last"          # "last": only the last listed calendar counts; "all": union
    weekday_base: int = 0               # Monday = weekday_base


@dataclass(frozen=True)
class ModelParams:
    """Prior and structure of the additive forecast model."""

    changepoint_prior_scale: float = CHANGEPOINT_PRIOR_SCALE
    max_changepoints: int = MAX_CHANGEPOINTS
    changepoint_range: float = CHANGEPOINT_RANGE
    trend_prior_sd: float = 5.0         # k and m ~ N(0, 5^2)
    beta_prior_sd: float = 10.0         # weekly, holiday and fin_mes ~ N(0, 10^2)
    sigma_prior_sd: float = 0.5         # sigma ~ half-N(0, 0.5^2)
    sigma_floor: float = 1e-9           # keeps exactly fitted series finite
    interval_z: float = INTERVAL_Z
    weekly_order: int = 3


@dataclass(frozen=True)
class BacktestParams:
    first_cutoff: dt.date = BACKTEST_FIRST_CUTOFF
    last_cutoff: dt.date = BACKTEST_LAST_CUTOFF
    step_days: int = BACKTEST_STEP_DAYS
    horizon: int = BACKTEST_HORIZON_DAYS
    min_train_rows: int = 2
    model: ModelParams = field(default_factory=ModelParams)
