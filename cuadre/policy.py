"""The business parameters of the bank."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Thresholds, rates and limits. To override them, pass a modified copy to any function that takes a ``policy``."""

    # Transactions above this amount are anomalies.
    anomaly_threshold: Decimal = Decimal("2500")
    # Interest rates per period for savings and loan accounts.
    savings_rate: Decimal = Decimal("0.005")
    loan_rate: Decimal = Decimal("0.015")
    # Account holders of this age or older are flagged for review.
    review_age: int = 80
    # A load is rejected when its discarded lines exceed this ratio or this count.
    discard_tolerance: Decimal = Decimal("0.75")
    skip_limit: int | None = None
    # Maximum amount an account may transfer per business date.
    daily_quota: Decimal = Decimal("500000")
    # ATM withdrawal rules: banknote denomination, maximum amount and session timeout.
    banknote: Decimal = Decimal("10000")
    withdrawal_cap: Decimal = Decimal("200000")
    session_seconds: int = 120


DEFAULT_POLICY = Policy()
