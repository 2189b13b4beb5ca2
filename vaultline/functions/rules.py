"""Ordered business rules expressed as CASE expressions (first match wins)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One labelled rule; ``when`` is a boolean column, a NULL result does not match."""

    label: str
    when: Column


def classify(rules: Sequence[Rule], default: str) -> Column:
    """Label by the first rule that holds, else ``default``."""
    expr = None
    for rule in rules:
        expr = F.when(rule.when, F.lit(rule.label)) if expr is None else expr.when(rule.when, F.lit(rule.label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Order priority tiers: priorities compared exactly as stored.
TIER1_PRIORITIES = ("1-URGENT", "2-HIGH")
TIER2_PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM")
TIER1_MIN_PRICE = 200000
TIER2_MIN_PRICE = 150000
TIER2_MAX_PRICE = 200000
TIER_LABELS = ("Tier-1", "Tier-2", "Tier-3")


def priority_tier(priority: str | Column = "O_ORDERPRIORITY", price: str | Column = "O_TOTALPRICE") -> Column:
    """Order tier: Tier-1 for urgent/high at 200,000 or more, Tier-2 for urgent/high/medium
    between 150,000 and 200,000 inclusive, Tier-3 otherwise (NULLs included)."""
    p = F.col(priority) if isinstance(priority, str) else priority
    v = F.col(price) if isinstance(price, str) else price
    return classify(
        [
            Rule("Tier-1", p.isin(*TIER1_PRIORITIES) & (v >= F.lit(TIER1_MIN_PRICE))),
            Rule("Tier-2", p.isin(*TIER2_PRIORITIES) & v.between(F.lit(TIER2_MIN_PRICE), F.lit(TIER2_MAX_PRICE))),
        ],
        "Tier-3",
    )


def tier1_violation(priority: str | Column = "O_ORDERPRIORITY", price: str | Column = "O_TOTALPRICE") -> Column:
    """True for a Tier-1 row that breaks the Tier-1 rule; a NULL condition is no violation."""
    p = F.col(priority) if isinstance(priority, str) else priority
    v = F.col(price) if isinstance(price, str) else price
    return F.coalesce(~p.isin(*TIER1_PRIORITIES) | (v < F.lit(TIER1_MIN_PRICE)), F.lit(False))
