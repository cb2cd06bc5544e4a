"""Business rules passed to jobs as parameters. The defaults are the school's rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

UNDEFINED = "undefined"

# Maps each language level to the Cyrillic spellings that managers enter for it.
LEVEL_SPELLINGS = {
    "A1": ("А1",),
    "A2": ("А2",),
    "B1": ("В1", "Б1"),
    "B2": ("В2",),
    "C1": ("С1",),
    "C2": ("С2",),
}

# A new lead should get its first call within this time.
RESPONSE_TARGET_SECONDS = 3600

# Initial payment amounts, in euros, for demo access rather than a course.
DEMO_PRICES = (1, 9)


@dataclass(frozen=True)
class DealRules:
    """Rules for classifying a deal as paid or lost and normalising its level and city."""

    # Matched as case-insensitive substrings of the stage, so "Unpaid" counts as paid.
    paid_stage_words: tuple[str, ...] = ("Paid", "Успешно", "Оплачено")
    lost_stage_words: tuple[str, ...] = ("Lost", "Проиграно", "Отказ")
    # An initial payment above this threshold marks a deal as paid regardless of its stage.
    paid_above: int = 0
    # Placeholder values that indicate a missing city.
    city_placeholders: tuple[str, ...] = ("-", "—", "none", "None")
    level_spellings: Mapping[str, tuple[str, ...]] = field(
        default_factory=LEVEL_SPELLINGS.copy
    )


@dataclass(frozen=True)
class CallBand:
    """Duration range of a valid conversation, from ``min_seconds`` to a quantile of all calls."""

    min_seconds: int = 90
    upper_quantile: float = 0.99


DEAL_RULES = DealRules()
CALL_BAND = CallBand()
