"""Raw source tables read with declared schemas.

A source lives at `<root>/<name>.parquet` (a file or a folder of parts).  The stored
schema is checked against the declared one before any data is read; a column stored with
another type is an error rather than a silent cast.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.schemas import SOURCE_SCHEMAS
from channelscope.sources.csv import MISSING_TOKENS, read_typed_csv

RAW_SOURCES = ("retail_sales", "cities", "consumer_survey", "competitor_signals", "market_factors", "products")


class SourceError(RuntimeError):
    """A required source is missing, unreadable or stored with the wrong types."""


class SourceMissing(SourceError):
    """A source that is not there or cannot be read."""


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        s = {f.name: f.dataType for f in stored.fields}
        return all(f.name in s and _same_type(s[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(declared)


def load_source(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one source with its declared schema; raise SourceError when it cannot."""
    schema = schema or SOURCE_SCHEMAS[name]
    path = source_path(root, name)
    try:
        stored = spark.read.parquet(path).schema
    except Exception as exc:
        raise SourceMissing(f"source {name!r} is missing or unreadable at {path}: {exc}") from exc
    have = {f.name: f.dataType for f in stored.fields}
    for f in schema.fields:
        if f.name not in have:
            raise SourceError(f"source {name!r} lacks declared column {f.name!r}")
        if not _same_type(have[f.name], f.dataType):
            raise SourceError(f"source {name!r} stores {f.name!r} as {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def load_csv_source(spark: SparkSession, root: str, name: str, date_format: str, missing: Iterable[str] | None = None) -> DataFrame:
    """Read the CSV files of one source, at `<root>/<name>.csv` (a file or a folder of parts), with its declared types."""
    path = f"{root.rstrip('/')}/{name}.csv"
    try:
        return read_typed_csv(spark, path, SOURCE_SCHEMAS[name], date_format, MISSING_TOKENS if missing is None else tuple(missing))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SourceMissing(f"source {name!r} is missing at {path}") from exc


def load_sources(spark: SparkSession, root: str, names: Iterable[str] = RAW_SOURCES, optional: Iterable[str] = ()) -> dict:
    """Load named sources into a dict.  A missing optional source maps to None."""
    optional = set(optional)
    out = {}
    for name in names:
        try:
            out[name] = load_source(spark, root, name)
        except SourceMissing:
            if name not in optional:
                raise
            out[name] = None
    return out


def source_tables_load(spark: SparkSession, root: str, names: Sequence[str] = RAW_SOURCES, optional: Iterable[str] = ()) -> DataFrame:
    """One row per named source: table_name, row_count, column_count and loaded.

    A required source that is missing or mistyped fails the job; a missing optional source
    is reported with loaded = false and null counts.  Row counts are one distributed count
    per source (footer metadata answers them for plain parquet).
    """
    tables = load_sources(spark, root, names, optional)
    parts = []
    for name in names:
        df = tables[name]
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("row_count"),
                F.lit(None).cast("long").alias("column_count"), F.lit(False).alias("loaded")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(SOURCE_SCHEMAS[name].fields)).cast("long").alias("column_count"), F.lit(True).alias("loaded")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
