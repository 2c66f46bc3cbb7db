"""Sales facts: the clean current sales lines and everything aggregated from them.

The raw facts are the only large input.  Every plan here shuffles them once on sale_id to
keep the newest arrival of each sale, and then reduces them with partially aggregated hash
aggregates before any join, so joins only ever see per-city or per-SKU rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.columns import (
    channel_key,
    clean_text,
    exact_money,
    exclude_dates,
    ratio,
    week_start,
)
from channelscope.operators.dedup import latest_per_key
from channelscope.operators.pivots import conditional_sums
from channelscope.operators.ranking import top_n_per_group

SALE_COLUMNS = ("sale_id", "sale_date", "city_id", "sku_id", "channel", "sales", "units_sold", "load_ts")


def current_sales(retail: DataFrame) -> DataFrame:
    """One row per sale_id: the newest arrival (latest load_ts), all columns as stored.

    Rows sharing sale_id and load_ts are exact copies, so the pick is deterministic.
    """
    return latest_per_key(retail.select(*SALE_COLUMNS), "sale_id", ["load_ts"])


def sales_lines(retail: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current sales lines usable for weekly figures.

    Drops excluded dates, null sale_date or city_id and channels outside the five known
    ones; channel becomes its key.  Adds week_start, money (sales as an exact decimal)
    and units (units_sold), both with null as 0.
    """
    cur = current_sales(retail)
    cur = cur.filter(F.col("sale_date").isNotNull() & F.col("city_id").isNotNull())
    cur = exclude_dates(cur, "sale_date", cfg.excluded_sale_dates)
    return (
        cur.withColumn("channel", channel_key("channel", cfg.sales_spellings))
        .filter(F.col("channel").isNotNull())
        .withColumns({
            "week_start": week_start("sale_date"),
            "money": F.coalesce(exact_money("sales"), F.lit(0)),
            "units": F.coalesce(F.col("units_sold"), F.lit(0)),
        })
    )


def weekly_channel_sales(retail: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly sales and units per city with one (sales, units) column pair per channel.

    One row per (week_start, city_id) with at least one usable line; a channel without
    lines gives 0.  Cities unknown to the city table still get rows.
    """
    lines = sales_lines(retail, cfg)
    money = conditional_sums("channel", {c: f"_{c}_money" for c in cfg.channels}, "money")
    units = conditional_sums("channel", {c: f"{c}_units" for c in cfg.channels}, "units")
    agg = lines.groupBy("week_start", "city_id").agg(*money, *units)
    return agg.select(
        "week_start", "city_id",
        *[F.col(f"_{c}_money").cast("double").alias(f"{c}_sales") for c in cfg.channels],
        *[F.col(f"{c}_units").cast("long") for c in cfg.channels],
    )


def weekly_sales_long(weekly: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """weekly_channel_sales in long form: (week_start, city_id, channel, sales)."""
    wide = weekly.select("week_start", "city_id", *[F.col(f"{c}_sales").alias(c) for c in cfg.channels])
    return wide.unpivot(["week_start", "city_id"], list(cfg.channels), "channel", "sales")


def channel_sales_growth(weekly: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Week-over-week change of each channel's sales per city.

    One row per weekly_channel_sales row and channel.  prev_sales is the same city and
    channel's sales in the calendar week just before, when the city has a sales row that
    week, else null: a gap is never read as two consecutive weeks.  sales_change is
    sales - prev_sales; sales_growth divides it by |prev_sales|, so a week that loses less
    to returns than the week before reads as growth; it is null when prev_sales is null or 0.

    The window holds one city and channel, so at most one row per week however many sales
    lines a hot city has; the facts are reduced by the weekly aggregate before it.
    """
    by_city = Window.partitionBy("city_id", "channel").orderBy("week_start")
    long = weekly_sales_long(weekly, cfg)
    prev = F.when(F.lag("week_start").over(by_city) == F.date_sub("week_start", 7), F.lag("sales").over(by_city))
    with_prev = long.withColumn("prev_sales", prev)
    change = F.col("sales") - F.col("prev_sales")
    growth = F.when(F.col("prev_sales") != 0, change / F.abs(F.col("prev_sales")))
    return with_prev.select("week_start", "city_id", "channel", "sales", "prev_sales",
                            change.alias("sales_change"), growth.alias("sales_growth"))


def channel_sales_share(weekly: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each channel's share of its city's weekly sales, all five channels per row."""
    total = sum((F.col(f"{c}_sales") for c in cfg.channels[1:]), F.col(f"{cfg.channels[0]}_sales"))
    with_total = weekly.withColumn("_total", total)
    long = with_total.select(
        "week_start", "city_id", "_total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"{c}_sales").alias("sales")) for c in cfg.channels])).alias("_p"),
    )
    return long.select(
        "week_start", "city_id", F.col("_p.channel").alias("channel"), F.col("_p.sales").alias("sales"),
        F.when(F.col("_total") != 0, F.col("_p.sales") / F.col("_total")).alias("share"),
    )


def top_cities_per_channel(weekly: DataFrame, n: int = 5, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top n cities by weekly sales per (week_start, channel); sales must be positive."""
    long = weekly_sales_long(weekly, cfg).filter(F.col("sales") > 0)
    ranked = top_n_per_group(long, ["week_start", "channel"], [F.col("sales").desc(), F.col("city_id").asc()], n, "city_rank")
    return ranked.select("week_start", "channel", "city_rank", "city_id", "sales")


def sku_weekly_sales(retail: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly lines, sales, units and distinct cities per SKU and channel (null SKU kept)."""
    lines = sales_lines(retail, cfg)
    agg = lines.groupBy("week_start", "sku_id", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("money").alias("_money"), F.sum("units").alias("units"),
        F.count_distinct("city_id").alias("cities"),
    )
    return agg.select("week_start", "sku_id", "channel", "lines",
                      F.col("_money").cast("double").alias("sales"), "units", "cities")


def _city_channel_totals(retail: DataFrame, cfg: ChannelConfig) -> DataFrame:
    """Per (city_id, channel): lines, exact money units and units (the pre-join reduction)."""
    return sales_lines(retail, cfg).groupBy("city_id", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("money").alias("money"), F.sum("units").alias("units"))


def _mix(totals: DataFrame, group: str, cfg: ChannelConfig) -> DataFrame:
    """Sum per (group, channel) and each channel's share of its group's total sales."""
    agg = totals.groupBy(group, "channel").agg(F.sum("money").alias("money"), F.sum("units").alias("units"))
    w = Window.partitionBy(group)
    share = F.when(F.sum("money").over(w) != 0, F.col("money") / F.sum("money").over(w))
    return agg.select(group, "channel", F.col("money").cast("double").alias("sales"),
                      F.col("units").cast("long").alias("units"), share.cast("double").alias("share"))


def city_tier_channel_mix(retail: DataFrame, city_master: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales and units per normalised city tier and channel, with shares within the tier.

    city_master is the current city table (see cities.city_master_ingest); unknown cities
    and unreadable tiers form the null tier.
    """
    totals = _city_channel_totals(retail, cfg).join(city_master.select("city_id", "city_tier"), "city_id", "left")
    return _mix(totals, "city_tier", cfg)


def income_bracket_channel_mix(retail: DataFrame, brackets: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales and units per city income bracket and channel, with shares within the bracket."""
    totals = _city_channel_totals(retail, cfg).join(brackets.select("city_id", "income_bracket"), "city_id", "left")
    return _mix(totals, "income_bracket", cfg)


def sales_by_flavor_channel(retail: DataFrame, products: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines, sales and units per product flavor and channel; unknown SKUs give null flavor."""
    per_sku = sales_lines(retail, cfg).groupBy("sku_id", "channel").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("money").alias("money"), F.sum("units").alias("units"))
    flavors = products.select("sku_id", clean_text("flavor").alias("flavor")).dropDuplicates(["sku_id"])
    joined = per_sku.join(flavors, "sku_id", "left")
    agg = joined.groupBy("flavor", "channel").agg(
        F.sum("lines").alias("lines"), F.sum("money").alias("money"), F.sum("units").alias("units"))
    return agg.select("flavor", "channel", F.col("lines").cast("long"),
                      F.col("money").cast("double").alias("sales"), F.col("units").cast("long"))


def sales_feed_gaps(retail: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of weeks in which a city's channel has no sales lines, though it had some before.

    A gap ends before the channel's next week with lines, or with the latest week of all sales; then it is still open.  A
    week whose lines sum to 0 is no gap.  city_silent_weeks counts the weeks of the gap in which the city has no lines in
    any channel, which hints at a missing delivery rather than a channel without sales.  usual_sales is the channel's mean
    over its weeks with lines.

    Windows hold one row per week and channel of a city, however many lines a city has.
    """
    weeks = sales_lines(retail, cfg).groupBy("city_id", "channel", "week_start").agg(F.sum("money").alias("money"))
    latest = weeks.agg(F.max("week_start").alias("latest")).scalar()
    city, own = Window.partitionBy("city_id"), Window.partitionBy("city_id", "channel")
    # nth numbers the weeks in which the city sells anything, so a difference of two counts those in between.
    rows = weeks.withColumn("nth", F.dense_rank().over(city.orderBy("week_start"))).withColumns({
        "latest": latest, "city_weeks": F.max("nth").over(city),
        "next_week": F.lead("week_start").over(own.orderBy("week_start")), "next_nth": F.lead("nth").over(own.orderBy("week_start")),
        "usual_sales": F.sum("money").over(own).cast("double") / F.count("*").over(own)})
    end = F.coalesce("next_week", F.date_add("latest", 7))
    length = (F.datediff(end, "week_start") / 7 - 1).cast("long")
    active = F.coalesce(F.col("next_nth") - 1, "city_weeks") - F.col("nth")
    return rows.filter(length > 0).select(
        "city_id", "channel", F.date_add("week_start", 7).alias("gap_start"), F.date_sub(end, 7).alias("gap_end"), length.alias("weeks"),
        F.col("next_week").isNull().alias("still_open"), (length - active).alias("city_silent_weeks"), "usual_sales")


def late_arrival_report(retail: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per sales week: stored rows, rows that arrived more than threshold_days late, and the
    longest delay in whole days.  Counts every stored row, repeats and corrections included."""
    rows = retail.filter(F.col("sale_date").isNotNull())
    delay_us = F.unix_micros("load_ts") - F.unix_date("sale_date").cast("long") * F.lit(86_400_000_000)
    rows = rows.select(week_start("sale_date").alias("week_start"), delay_us.alias("_d"))
    return rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("_d") > F.lit(threshold_days * 86_400_000_000), True)).alias("late_arrivals"),
        F.floor(F.max("_d") / F.lit(86_400_000_000)).cast("long").alias("max_delay_days"),
    )


def approx_sale_value_quantiles(retail: DataFrame, accuracy: int = 10000, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of sale line value per channel.

    A mergeable sketch per channel: each returned value is a stored sales value whose rank
    is within n / accuracy of the target rank.
    """
    cur = current_sales(retail).withColumn("channel", channel_key("channel", cfg.sales_spellings))
    cur = cur.filter(F.col("channel").isNotNull() & F.col("sales").isNotNull())
    q = cur.groupBy("channel").agg(F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("channel", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def retail_sales_ingest(retail: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The current sales lines with the reason why a line cannot be used, null for valid ones.

    Each sale_id is judged on its newest arrival.  The first failing check gives the
    reason: missing_date, missing_city, missing_amount (sales or units null),
    unknown_channel.  Valid rows keep every stored column with channel as its key;
    returns and unknown SKUs or cities are valid.
    """
    cur = current_sales(retail)
    key = channel_key("channel", cfg.sales_spellings)
    reason = (F.when(F.col("sale_date").isNull(), F.lit("missing_date"))
              .when(F.col("city_id").isNull(), F.lit("missing_city"))
              .when(F.col("sales").isNull() | F.col("units_sold").isNull(), F.lit("missing_amount"))
              .when(key.isNull(), F.lit("unknown_channel")))
    return cur.withColumns({"channel": F.when(reason.isNull(), key).otherwise(F.col("channel")), "reason": reason})
