"""City master data: current rows, parsed income, normalised tier and income brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.columns import one_hot, parse_plain_number, quantile_bins, strip_space
from channelscope.operators.dedup import latest_per_key

CITY_COLUMNS = ("city_id", "city_name", "state", "city_tier", "population_density", "per_capita_income", "updated_at")


def current_cities(cities: DataFrame) -> DataFrame:
    """One row per city_id: the latest updated_at (rows equal on both are copies)."""
    return latest_per_key(cities.select(*CITY_COLUMNS), "city_id", ["updated_at"])


def normalised_tier(c) -> F.Column:
    """'Tier 1'..'Tier 3' when the text reads tier1..tier3 ignoring case, spaces and hyphens."""
    squashed = F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[\s\-]", ""))
    expr = None
    for n in ("1", "2", "3"):
        cond = squashed == F.lit(f"tier{n}")
        expr = F.when(cond, F.lit(f"Tier {n}")) if expr is None else expr.when(cond, F.lit(f"Tier {n}"))
    return expr


def city_master_ingest(cities: DataFrame) -> DataFrame:
    """Current city rows with trimmed name, normalised tier and parsed income.

    income_valid is false when stored income text is present but is not a plain number.
    """
    cur = current_cities(cities)
    income = parse_plain_number("per_capita_income")
    return cur.select(
        "city_id", strip_space("city_name").alias("city_name"), "state",
        normalised_tier("city_tier").alias("city_tier"), "population_density",
        income.alias("per_capita_income"),
        (F.col("per_capita_income").isNull() | income.isNotNull()).alias("income_valid"),
        "updated_at",
    )


def city_income_brackets(cities: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per current city: parsed income, its quartile bracket and one flag per bracket.

    Edges are the exact quantiles 0, .25, .5, .75 and 1 of the non-null incomes (one
    global aggregate over the city table, run once as a scalar subquery).  Bins are closed
    on the right and the lowest includes its left edge; repeated edges fail the job.
    """
    cur = current_cities(cities).withColumn("per_capita_income", parse_plain_number("per_capita_income"))
    edges = cur.select(F.percentile("per_capita_income", [0.0, 0.25, 0.5, 0.75, 1.0])).scalar()
    bracket = quantile_bins("per_capita_income", edges, list(cfg.income_brackets))
    out = cur.select("city_id", "city_name", "city_tier", "per_capita_income", bracket.alias("income_bracket"))
    return out.withColumns(one_hot("income_bracket", {name: f"income_{suffix}" for name, suffix in cfg.income_brackets.items()}))
