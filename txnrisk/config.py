"""Business constants of the fraud analytics: thresholds, lists and weights.

All jobs take a :class:`RiskConfig`; the defaults are the values the fraud
team works with today.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskConfig:
    # Transactions strictly above this amount are high-value (rule 01).
    high_amount_threshold: float = 5000.0
    # Card-absent transactions of this amount or more are alerts of their own.
    high_value_cnp_threshold: float = 1000.0
    # Countries that count as home; any other non-null country is foreign.
    # Compared exactly, so 'us' or 'GB' are foreign.
    home_countries: tuple[str, ...] = ("US", "UK", "CA", "AU", "DE")
    # A transaction this many minutes or less after the user's previous one
    # (after rounding the gap to 2 decimals, strictly below) is rapid.
    rapid_minutes: float = 10.0
    # Amount bands: left-closed cuts and their labels (en dashes).
    amount_edges: tuple[float, ...] = (50.0, 200.0, 1000.0, 5000.0)
    amount_labels: tuple[str, ...] = ("< $50", "$50–$200", "$200–$1K", "$1K–$5K", "> $5K")
    # Fraud reasons and their risk-score weights, in report order.
    reason_weights: tuple[tuple[str, int], ...] = (
        ("HIGH_AMOUNT", 3),
        ("FOREIGN_COUNTRY", 4),
        ("HIGH_VALUE_CNP", 3),
        ("RAPID_SUCCESSION", 2),
    )
    # Size of the SQL leaderboard and of the dashboard leaderboard.
    leaderboard_size: int = 500
    dashboard_size: int = 20
    # Countries that generated foreign-country fraud uses.
    fraud_countries: tuple[str, ...] = ("NG", "RU", "CN", "BR", "PK", "UA", "RO", "VN", "KE", "GH")
    # A user with more rows than this, and more than twice a task's fair
    # share (rows / tasks), is a hot key: per-user ordered work for it is
    # split by time so no single task holds it. Tasks default to the
    # session's shuffle partitions.
    hot_key_rows: int = 100_000
    hot_key_tasks: int | None = None

    @property
    def reasons(self) -> tuple[str, ...]:
        return tuple(r for r, _ in self.reason_weights)


DEFAULT_CONFIG = RiskConfig()
