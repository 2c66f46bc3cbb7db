"""Scalar column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space around the text; inner text is unchanged."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_text(c) -> Column:
    """Trimmed, lower-cased text; used to normalise brands and flavors."""
    return F.lower(strip_space(c))


def channel_key(c, spellings: Mapping[str, str]) -> Column:
    """Map channel text to its engine key, ignoring case and surrounding white space.

    Text that matches no spelling (or is null) gives null.
    """
    norm = clean_text(c)
    expr = None
    for key, spelling in spellings.items():
        cond = norm == F.lit(spelling.lower())
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def canonical_text(c, allowed: Iterable[str]) -> Column:
    """Return the allowed spelling that matches c ignoring case and outer spaces, else null."""
    norm = clean_text(c)
    expr = None
    for value in allowed:
        cond = norm == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def week_start(c) -> Column:
    """The Monday on or before a date."""
    c = _col(c)
    return F.date_sub(c, F.weekday(c))


def exclude_dates(df: DataFrame, column: str, dates: Sequence) -> DataFrame:
    """Drop rows on the given dates; null dates are kept."""
    if not dates:
        return df
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin([F.lit(d) for d in dates]))


def parse_plain_number(c) -> Column:
    """Parse text as a number only if, after trimming, it is a plain decimal.

    Thousands separators, letters, 'n/a' and empty text give null (unlike a bare cast,
    which would read '12d' as 12).
    """
    text = strip_space(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def ratio(num, den) -> Column:
    """True division; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def weighted_sum(terms: Sequence[tuple]) -> Column:
    """Sum of weight * column, left to right; one null term makes the sum null."""
    parts = [F.lit(float(w)) * _col(c) for c, w in terms]
    return reduce(lambda a, b: a + b, parts)


def row_mean(cols: Sequence) -> Column:
    """Mean across columns, skipping nulls; null when all are null."""
    cols = [_col(c) for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    present = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols])
    return F.try_divide(total, present.cast("double"))


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A Python string or number as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def sql_double(value: float) -> str:
    """A double literal in Spark SQL expression text."""
    return f"{float(value)!r}D"


def weighted_sum_sql(terms: Sequence[tuple]) -> str:
    """weighted_sum as SQL text over (expression text, weight) pairs.

    A plan with many weighted terms is handed to Spark as one expression per output
    column (one call to F.expr) rather than one JVM call per operator.
    """
    parts = [f"({sql_double(w)} * ({text}))" for text, w in terms]
    return "(" + " + ".join(parts) + ")"


def row_mean_sql(texts: Sequence[str]) -> str:
    """row_mean as SQL text: mean across expressions, skipping nulls; null when all are null."""
    total = " + ".join(f"coalesce(({t}), 0.0D)" for t in texts)
    present = " + ".join(f"(CASE WHEN ({t}) IS NOT NULL THEN 1 ELSE 0 END)" for t in texts)
    return f"try_divide({total}, CAST({present} AS DOUBLE))"


def row_argmax(named_cols: Sequence[tuple]) -> Column:
    """Name of the largest non-null column; the first listed wins ties; all null gives null.

    named_cols is a sequence of (name, column).  Each column is read once: the greatest
    of (value, priority) structs picks the largest value and, among equal values, the
    highest priority, which is given to the earliest column.
    """
    cols = [(name, _col(c)) for name, c in named_cols]
    n = len(cols)
    candidates = [F.when(c.isNotNull(), F.struct(c.cast("double").alias("v"), F.lit(n - i).alias("p")))
                  for i, (_, c) in enumerate(cols)]
    best = F.greatest(*candidates) if n > 1 else candidates[0]
    names = F.array(*[F.lit(name) for name, _ in reversed(cols)])
    return F.when(best.isNotNull(), F.element_at(names, best.getField("p")))


def exact_money(c) -> Column:
    """Money as a decimal with ten places, so that sums are exact and independent of partitioning."""
    return _col(c).cast("decimal(28,10)")


def quantile_bins(c, edges: Column, labels: Sequence[str]) -> Column:
    """Label of the bin holding c, for edges [q0, q1, ..., qk] held in an array column.

    Bins are closed on the right and the first includes its left edge: [q0, q1], (q1, q2],
    ..., (qk-1, qk].  Null gives null; repeated edges fail the query rather than leave a
    bin empty.
    """
    x = _col(c)
    n = len(labels)
    repeated = reduce(lambda a, b: a | b, [edges[i] == edges[i + 1] for i in range(n)])
    out = F.when(x.isNull(), F.lit(None).cast("string")).when(
        repeated, F.raise_error(F.lit("quantile edges are not unique")).cast("string"))
    for i, label in enumerate(labels[:-1]):
        out = out.when(x <= edges[i + 1], F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def one_hot(c, levels: Mapping[str, str]) -> dict:
    """One boolean flag per declared level (level -> output column); null sets no flag."""
    x = _col(c)
    return {name: F.coalesce(x == F.lit(level), F.lit(False)) for level, name in levels.items()}
