"""Min-max scaling fitted on a whole DataFrame.

One fit is one aggregate: the min and max of every fitted column, packed in a struct and
attached to the scaled rows as one column holding a single scalar subquery.  Spark runs
it once, reuses the fitted rows' exchange in the main plan, and needs no cross join, no
driver round trip and no single-partition window.  Scaled expressions read fields of that
column, so the subquery appears once in the plan however many columns are scaled.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.columns import sql_literal, sql_name


class MinMaxFit:
    """Min and max of columns over the non-null values of `fit`.

    scaled(c) is (x - min) / (max - min); a column constant in `fit` scales to 0, null stays null,
    and booleans count as 1 and 0.  The figures can be saved as a table, to scale later rows alike.
    """

    def __init__(self, fit: DataFrame, columns: Sequence[str], name: str = "_minmax"):
        self.name = name
        self.columns = list(dict.fromkeys(columns))
        fields = []
        for i, c in enumerate(self.columns):
            src = f"CAST({sql_name(c)} AS DOUBLE)"
            fields += [f"min({src}) AS lo{i}", f"max({src}) AS hi{i}"]
        # One expression for the whole struct keeps plan building to a few JVM calls.
        self._fitted = fit.agg(F.expr(f"struct({', '.join(fields)})").alias("s"))
        self._stats = self._fitted.select("s").scalar()

    def figures(self) -> DataFrame:
        """column_name, lo and hi of every fitted column."""
        rows = [f"struct({sql_literal(c)} AS column_name, s.lo{i} AS lo, s.hi{i} AS hi)" for i, c in enumerate(self.columns)]
        return self._fitted.selectExpr(f"inline(array({', '.join(rows)}))")

    @classmethod
    def from_figures(cls, figures: DataFrame, columns: Sequence[str]) -> "MinMaxFit":
        """The fit that figures() described; a column missing there has no range, so it scales to null."""
        ends = figures.selectExpr("column_name", "explode(array(lo, hi)) AS value")
        return cls(ends.select(*[F.expr(f"CASE WHEN column_name = {sql_literal(c)} THEN value END").alias(c) for c in dict.fromkeys(columns)]), columns)

    def attach(self, df: DataFrame) -> DataFrame:
        """df with the fitted statistics as one struct column; drop it when done."""
        return df.withColumn(self.name, self._stats)

    def bounds(self, column: str) -> tuple:
        i = self.columns.index(column)
        stats = F.col(self.name)
        return stats.getField(f"lo{i}"), stats.getField(f"hi{i}")

    def scaled_sql(self, column: str) -> str:
        """SQL text of the scaled column in an attached frame."""
        i = self.columns.index(column)
        lo, hi = f"{sql_name(self.name)}.lo{i}", f"{sql_name(self.name)}.hi{i}"
        x = f"CAST({sql_name(column)} AS DOUBLE)"
        return (f"(({x} - CASE WHEN {hi} = {lo} THEN {x} ELSE {lo} END) / "
                f"CASE WHEN ({hi} - {lo}) = 0 THEN 1.0D ELSE ({hi} - {lo}) END)")

    def scaled(self, column: str, value: Column | None = None) -> Column:
        """Scaled value of `value` (default: the column of the same name) in an attached frame."""
        if value is None:
            return F.expr(self.scaled_sql(column))
        lo, hi = self.bounds(column)
        x = (value if value is not None else F.col(column)).cast("double")
        span = hi - lo
        return (x - F.when(span == 0, x).otherwise(lo)) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def min_max_scale(df: DataFrame, columns: Sequence[str] | Mapping[str, str], fit: DataFrame | None = None) -> DataFrame:
    """Scale columns of df to [0, 1], fitted on `fit` (default: df itself).

    columns is a list (scaled in place) or a mapping of source column to output name.
    """
    fit = df if fit is None else fit
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    mm = MinMaxFit(fit, list(mapping))
    return mm.attach(df).withColumns({out: mm.scaled(src) for src, out in mapping.items()}).drop(mm.name)
