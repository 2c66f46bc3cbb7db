"""Declared schemas of the raw sources and of the tables the engine writes."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.BooleanType()

METRIC = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", D)]))
PARAM = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))

SOURCE_SCHEMAS = {
    "retail_sales": _schema(
        ("sale_id", L), ("sale_date", DT), ("city_id", L), ("sku_id", L), ("channel", S),
        ("sales", D), ("units_sold", L), ("load_ts", TS),
    ),
    "cities": _schema(
        ("city_id", L), ("city_name", S), ("state", S), ("city_tier", S),
        ("population_density", D), ("per_capita_income", S), ("updated_at", TS),
    ),
    "products": _schema(
        ("sku_id", L), ("product_name", S), ("flavor", S), ("pack_size_ml", L),
        ("pack_type", S), ("mrp", D), ("launched_on", DT),
    ),
    "consumer_survey": _schema(
        ("response_id", L), ("city_id", L), ("customer_id", L), ("preferred_channel", S),
        ("purchase_frequency", L), ("price_sensitivity", S), ("income_level", D),
        ("age_group", S), ("preferred_flavor", S), ("comments", S), ("surveyed_at", TS),
    ),
    "competitor_signals": _schema(
        ("signal_id", L), ("week_start", DT), ("channel", S), ("brand", S), ("source", S),
        ("mentions_count", L), ("share_of_voice", D), ("sentiment_score", D), ("captured_at", TS),
    ),
    "market_factors": _schema(
        ("record_id", L), ("week_start", DT), ("city_id", L), ("avg_temp_c", D),
        ("rainfall_mm", D), ("fuel_price", D), ("consumer_confidence", D),
        ("promo_intensity", D), ("festival", S), ("recorded_at", TS),
    ),
    "model_runs": _schema(
        ("run_id", S), ("experiment_id", L), ("experiment_name", S),
        ("experiment_updated_at", TS), ("status", S), ("start_time", TS), ("end_time", TS),
        ("metrics", METRIC), ("params", PARAM),
    ),
    "model_versions": _schema(
        ("version_id", L), ("model_name", S), ("version", L), ("created_at", TS),
        ("run_id", S), ("source_path", S),
    ),
    "prediction_log": _schema(
        ("prediction_id", L), ("model_name", S), ("model_version", L), ("week_start", DT),
        ("city_id", L), ("predicted_channel", S), ("actual_channel", S), ("confidence", D),
        ("scored_at", TS),
    ),
}

CHANNELS_ORDER = ("ecommerce", "general_trade", "horeca", "modern_trade", "qcommerce")

FACTOR_COLUMNS = ("avg_temp_c", "rainfall_mm", "fuel_price", "consumer_confidence", "promo_intensity", "festival")

FEATURE_TABLE_SCHEMA = _schema(
    ("week_start", DT), ("city_id", L),
    *[(f"{c}_units", L) for c in CHANNELS_ORDER],
    *[(f"{c}_sales_scaled", D) for c in CHANNELS_ORDER],
    ("city_name", S), ("city_tier", S), ("income_bracket", S),
    ("unique_customers", L), ("total_purchase_frequency", L), ("high_sensitivity_share", D),
    ("median_income", D),
    *[(f"affinity_{c}", D) for c in CHANNELS_ORDER],
    ("avg_temp_c", D), ("rainfall_mm", D), ("fuel_price", D), ("consumer_confidence", D),
    ("promo_intensity", D), ("festival", S),
    ("demographic_score", D),
    *[(f"market_{c}", D) for c in CHANNELS_ORDER],
    *[(f"combined_{c}", D) for c in CHANNELS_ORDER],
    ("optimal_channel", S),
)
