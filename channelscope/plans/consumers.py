"""Consumer survey: normalised answers, per-city profiles and flavor preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.columns import canonical_text, channel_key, clean_text, sql_literal, sql_name, strip_space
from channelscope.operators.dedup import distinct_by_key
from channelscope.operators.median import exact_median
from channelscope.operators.ranking import top_category
from channelscope.session import cut_lineage

SURVEY_COLUMNS = ("response_id", "city_id", "customer_id", "preferred_channel", "purchase_frequency",
                  "price_sensitivity", "income_level", "age_group", "preferred_flavor", "comments", "surveyed_at")


def survey_responses(survey: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per response_id with normalised categories.

    preferred_channel becomes its key, price_sensitivity High/Medium/Low, age_group one of
    the declared groups (else null), preferred_flavor trimmed and lower-cased.
    """
    return distinct_by_key(survey.select(*SURVEY_COLUMNS), "response_id").withColumns(_normalised(cfg))


def _normalised(cfg: ChannelConfig) -> dict:
    age = strip_space("age_group")
    return {
        "preferred_channel": channel_key("preferred_channel", cfg.survey_spellings),
        "price_sensitivity": canonical_text("price_sensitivity", cfg.price_sensitivity),
        "age_group": F.when(age.isin(list(cfg.age_groups)), age),
        "preferred_flavor": clean_text("preferred_flavor"),
    }


def consumer_survey_ingest(survey: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survey answers with the reason why one cannot be used, null for valid ones.

    Valid answers have city_id and customer_id and carry normalised categories; the
    quarantine keeps the stored row with reason missing_city or missing_customer.
    """
    raw = distinct_by_key(survey.select(*SURVEY_COLUMNS), "response_id")
    reason = (F.when(F.col("city_id").isNull(), F.lit("missing_city"))
              .when(F.col("customer_id").isNull(), F.lit("missing_customer")))
    clean = {name: F.when(reason.isNull(), value).otherwise(F.col(name)) for name, value in _normalised(cfg).items()}
    return raw.withColumns({**clean, "reason": reason})


PROFILE_INPUTS = ("city_id", "customer_id", "preferred_channel", "purchase_frequency", "price_sensitivity",
                  "age_group", "income_level")


def consumer_channel_profile(survey: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG, checkpoint: bool = False) -> DataFrame:
    """Per-city survey profile in one grouped aggregate plus an exact median.

    Counts use answers with a customer_id; shares divide them by the city's distinct
    customers (a customer answering twice counts twice).  Purchase-frequency sums use all
    answers with null as 0.  One row per city with at least one customer_id.

    The aggregate and the median each read the deduplicated answers, and column pruning
    gives each its own shuffle on response_id.  With checkpoint=True the answers are
    deduplicated once, cut to the columns used, and written to the shared checkpoint
    folder, so both read that copy instead of the raw survey.
    """
    r = survey_responses(survey, cfg).filter(F.col("city_id").isNotNull())
    if checkpoint:
        r = cut_lineage(r.select(*PROFILE_INPUTS))
    # Conditional aggregates as SQL text: one JVM call per output column to build.
    def customers_where(cond: str) -> str:
        return f"count(CASE WHEN customer_id IS NOT NULL AND {cond} THEN 1 END)"

    aggs = {"unique_customers": "count(DISTINCT customer_id)", "_answers": "count(customer_id)"}
    aggs.update({f"customers_{c}": customers_where(f"preferred_channel = {sql_literal(c)}") for c in cfg.channels})
    aggs.update({f"frequency_{c}": f"coalesce(sum(CASE WHEN preferred_channel = {sql_literal(c)} "
                                   f"THEN coalesce(purchase_frequency, 0) END), 0)" for c in cfg.channels})
    aggs["total_purchase_frequency"] = "coalesce(sum(coalesce(purchase_frequency, 0)), 0)"
    aggs["_high"] = customers_where("price_sensitivity = 'High'")
    aggs.update({f"_age_{s}": customers_where(f"age_group = {sql_literal(g)}") for g, s in cfg.age_groups.items()})
    per_city = r.groupBy("city_id").agg(*[F.expr(e).alias(k) for k, e in aggs.items()]).filter(F.col("_answers") > 0)

    def share(col: str) -> str:
        return f"CAST({sql_name(col)} AS DOUBLE) / CAST(unique_customers AS DOUBLE)"

    cols = {"city_id": "city_id", "unique_customers": "CAST(unique_customers AS BIGINT)"}
    cols.update({f"customers_{c}": f"CAST(customers_{c} AS BIGINT)" for c in cfg.channels})
    cols.update({f"share_{c}": share(f"customers_{c}") for c in cfg.channels})
    cols.update({f"frequency_{c}": f"CAST(frequency_{c} AS BIGINT)" for c in cfg.channels})
    cols["total_purchase_frequency"] = "CAST(total_purchase_frequency AS BIGINT)"
    cols["high_sensitivity_share"] = share("_high")
    cols.update({f"age_{s}_share": share(f"_age_{s}") for s in cfg.age_groups.values()})
    profile = per_city.select(*[F.expr(e).alias(k) for k, e in cols.items()])
    median = exact_median(r, ["city_id"], "income_level", "median_income")
    joined = profile.join(median, "city_id", "left")
    order = ["city_id", "unique_customers", *[f"customers_{c}" for c in cfg.channels], *[f"share_{c}" for c in cfg.channels],
             *[f"frequency_{c}" for c in cfg.channels], "total_purchase_frequency", "high_sensitivity_share",
             "median_income", *[f"age_{s}_share" for s in cfg.age_groups.values()]]
    return joined.select(*order)


def _counted_answers(survey: DataFrame, cfg: ChannelConfig) -> DataFrame:
    return survey_responses(survey, cfg).filter(F.col("city_id").isNotNull() & F.col("customer_id").isNotNull())


def flavor_share_per_city(survey: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answers per (city, flavor) and their share of the city's distinct customers."""
    r = _counted_answers(survey, cfg)
    customers = r.groupBy("city_id").agg(F.count_distinct("customer_id").alias("_customers"))
    per_flavor = (r.filter(F.col("preferred_flavor").isNotNull())
                  .groupBy("city_id", F.col("preferred_flavor").alias("flavor")).agg(F.count(F.lit(1)).alias("responses")))
    return per_flavor.join(customers, "city_id").select(
        "city_id", "flavor", "responses", (F.col("responses") / F.col("_customers")).alias("share"))


def top_flavor_per_city(survey: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most often preferred flavor per city; ties go to the first flavor in text order."""
    return top_category(_counted_answers(survey, cfg), ["city_id"], "preferred_flavor", "top_flavor", "responses")


def approx_distinct_customers_per_city(survey: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city (relative standard error rsd)."""
    r = survey.filter(F.col("city_id").isNotNull() & F.col("customer_id").isNotNull())
    return r.groupBy("city_id").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def approx_median_income_per_city(survey: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median income per city; rank error at most n / accuracy."""
    r = distinct_by_key(survey.select("response_id", "city_id", "income_level"), "response_id")
    r = r.filter(F.col("city_id").isNotNull() & F.col("income_level").isNotNull())
    return r.groupBy("city_id").agg(F.percentile_approx("income_level", 0.5, accuracy).alias("approx_median"))
