"""Study parameters shared by the operators.

Every number that defines a result lives here, so a job can override it in
one place (``dataclasses.replace(DEFAULTS, estimation_days=30)``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    # Exchange wall clock is UTC-03:00 all year (no daylight saving).
    exchange_offset_minutes: int = -180
    # Symbol of the market index series.
    index_symbol: str = "^MKTX"
    # Abnormal-return horizons, in bars after the event.
    horizons: tuple[int, ...] = (1, 6, 24)
    # Market-model estimation window and minimum sample.
    estimation_days: int = 60
    min_aligned_bars: int = 30
    min_returns: int = 20
    # Dynamic threshold: k times the spread of earlier reactions.
    threshold_k: float = 1.5
    min_symbol_history: int = 5
    min_global_history: int = 20
    # Fundamentals become visible this many days after the period end.
    publication_lag_days: int = 45
    # Daily-close probes of the price-impact table.
    asof_tolerance_days: int = 14
    impact_business_days: int = 5
    # Peer graph.
    peer_days: int = 60
    peer_cutoff: float = 0.6
    contagion_hours: int = 24
    # Time-ordered splits.
    train_fraction: float = 0.70
    validation_fraction: float = 0.15
    production_cut: float = 0.85
    n_folds: int = 4
    # Width of the time buckets used by two-level running aggregates; it bounds
    # the rows one window task sees for a single busy key.
    bucket_days: int = 7
    # Largest lexicon (keyword terms) that may be shipped to every task.
    max_lexicon_terms: int = 100_000


DEFAULTS = StudyConfig()

# Event categories in rule order; "operational" is the fallback.
CATEGORIES = (
    "earnings",
    "mna",
    "dividends",
    "guidance",
    "regulatory",
    "governance",
    "operational",
)
# Categories that make an event at least "moderate".
MODERATE_CATEGORIES = ("earnings", "mna", "dividends", "regulatory")
SENTIMENTS = ("negative", "neutral", "positive")
INTENSITIES = ("mild", "moderate", "severe")
