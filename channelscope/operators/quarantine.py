"""Rows tagged with the reason why they cannot be used, split into clean and quarantined ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_reason(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of rows whose column reason is null where they are usable."""
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def write_by_reason(tagged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write tagged rows in one pass, clean and quarantined ones in folders of their own; return both.

    The folder must not exist yet.
    """
    state = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows = tagged.withColumn("state", state)
    rows.write.partitionBy("state").parquet(folder)
    written = tagged.sparkSession.read.schema(rows.schema).parquet(folder)
    return (written.filter("state = 'clean'").select(*[c for c in tagged.columns if c != "reason"]),
            written.filter("state = 'quarantine'").select(*tagged.columns))
