"""Business vocabulary and scoring weights of the channel engine.

All spellings, brand pairs and weights live here so that a deployment can change them
without touching the plans.  Defaults follow the packaged-juice workload the engine was
built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Channel keys used inside the engine, in tie-break order.
CHANNELS = ("ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce")

# How sales lines and competitor signals spell each channel.
SALES_SPELLINGS = {
    "ecommerce": "E Commerce",
    "general_trade": "General Trade",
    "horeca": "HoReCa",
    "modern_trade": "Modern Trade",
    "qcommerce": "Q Commerce",
}

# How survey answers spell each channel.
SURVEY_SPELLINGS = {
    "ecommerce": "E-commerce",
    "general_trade": "General Trade",
    "horeca": "HoReCa",
    "modern_trade": "Modern Trade",
    "qcommerce": "Q-commerce",
}

# Label text written for the optimal channel.
LABELS = {
    "ecommerce": "E-commerce_Channel",
    "general_trade": "General_Trade",
    "horeca": "HoReCa",
    "modern_trade": "Modern_Trade",
    "qcommerce": "Q_Commerce",
}

# Competitor brands whose sentiment counts toward each channel's market score.
BRAND_PAIRS = {
    "ecommerce": ("cartwise basics", "brightgrove", "fieldfresh pulp"),
    "general_trade": ("brightgrove", "paperlane"),
    "horeca": ("nectarra", "brightgrove", "paperlane"),
    "modern_trade": ("nectarra", "brightgrove"),
    "qcommerce": ("brightgrove", "tropiq"),
}

# Survey age groups and the column suffix each one gets.
AGE_GROUPS = {
    "18-25": "18_25",
    "26-35": "26_35",
    "36-45": "36_45",
    "46-55": "46_55",
    "55+": "55_plus",
}

PRICE_SENSITIVITY = ("High", "Medium", "Low")

# Income brackets by quartile, lowest first, with their flag column suffix.
INCOME_BRACKETS = {
    "Low": "low",
    "Lower Middle": "lower_middle",
    "Upper Middle": "upper_middle",
    "High": "high",
}

# Weights of the demographic score: income flags, then age shares.
DEMOGRAPHIC_WEIGHTS = {
    "income_low": 0.1,
    "income_upper_middle": 0.2,
    "income_high": 0.3,
    "age_18_25_share": 0.2,
    "age_26_35_share": 0.2,
    "age_36_45_share": 0.1,
    "age_46_55_share": 0.1,
    "age_55_plus_share": 0.1,
}


@dataclass(frozen=True)
class ChannelConfig:
    """Vocabulary, weights and filters of one deployment of the channel engine."""

    channels: tuple = CHANNELS
    sales_spellings: dict = field(default_factory=lambda: dict(SALES_SPELLINGS))
    survey_spellings: dict = field(default_factory=lambda: dict(SURVEY_SPELLINGS))
    labels: dict = field(default_factory=lambda: dict(LABELS))
    brand_pairs: dict = field(default_factory=lambda: {k: tuple(v) for k, v in BRAND_PAIRS.items()})
    age_groups: dict = field(default_factory=lambda: dict(AGE_GROUPS))
    price_sensitivity: tuple = PRICE_SENSITIVITY
    income_brackets: dict = field(default_factory=lambda: dict(INCOME_BRACKETS))
    demographic_weights: dict = field(default_factory=lambda: dict(DEMOGRAPHIC_WEIGHTS))
    # affinity = share_weight * mm(share) + frequency_weight * mm(frequency)
    affinity_share_weight: float = 0.3
    affinity_frequency_weight: float = 0.7
    # market = affinity_weight * affinity + impact_weight * mean(mm(pair impact))
    market_affinity_weight: float = 0.6
    market_impact_weight: float = 0.4
    # combined = market + demographic + scaled sales, with these weights
    combined_market_weight: float = 0.4
    combined_demographic_weight: float = 0.3
    combined_sales_weight: float = 0.3
    # Sales on these dates form a one-day week at the start of the span and are left out.
    excluded_sale_dates: tuple = (dt.date(2023, 1, 1),)

    def pairs(self):
        """(channel, brand) pairs that feed market scores, in channel then brand order."""
        return [(ch, b) for ch in self.channels for b in self.brand_pairs.get(ch, ())]


DEFAULT_CONFIG = ChannelConfig()


def pair_column(channel: str, brand: str) -> str:
    """Column name holding a channel/brand sentiment impact."""
    slug = "".join(ch if ch.isalnum() else "_" for ch in brand.lower())
    return f"impact_{channel}_{slug}"
