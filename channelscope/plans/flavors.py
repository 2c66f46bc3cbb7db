"""Flavors that customers want beside those that are sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_CONFIG, ChannelConfig
from channelscope.functions.columns import clean_text
from channelscope.plans.consumers import survey_responses
from channelscope.plans.sales import sales_lines


def flavor_demand_gap(survey: DataFrame, retail: DataFrame, products: DataFrame, cfg: ChannelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per city and flavor: answers that prefer it, units sold, the city's shares of both, and their difference.

    A positive gap means more wanted than sold.  Each side is counted before they meet, and sales are summed per
    city and SKU before the product lookup.  A share is null where its side has no positive total in the city.
    """
    wanted = (survey_responses(survey, cfg).filter("city_id is not null and preferred_flavor is not null")
              .groupBy("city_id", F.col("preferred_flavor").alias("flavor")).agg(F.count("*").alias("answers")))
    flavors = products.select("sku_id", clean_text("flavor").alias("flavor")).filter("flavor is not null").dropDuplicates(["sku_id"])
    sold = (sales_lines(retail, cfg).groupBy("city_id", "sku_id").agg(F.sum("units").alias("units")).join(flavors, "sku_id")
            .groupBy("city_id", "flavor").agg(F.sum("units").cast("long").alias("units")))
    both = wanted.join(sold, ["city_id", "flavor"], "full").withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("answers", "units")})
    city = Window.partitionBy("city_id")

    def share(c: str) -> F.Column:
        total = F.sum(c).over(city)
        return F.when(total > 0, F.col(c) / total)

    shares = both.withColumns({"demand_share": share("answers"), "unit_share": share("units")})
    return shares.select("city_id", "flavor", "answers", "units", "demand_share", "unit_share", (F.col("demand_share") - F.col("unit_share")).alias("gap"))
