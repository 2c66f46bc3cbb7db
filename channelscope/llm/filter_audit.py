"""What each text filter removes alone, after others and in every order."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.session import fresh_folder

SPACE = r" \x09-\x0D"
# Each filter by its letter, as the SQL condition that a text fails it.  `words` holds its words.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPY_FILTER = "E"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """doc_id, part, text digest and mask of every row; bit k of the mask stands for the kth failed text filter."""
    words = F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    mask = " + ".join(f"if({fails}, {1 << k}, 0)" for k, fails in enumerate(TEXT_FILTERS.values()))
    return rows.withColumn("words", words).select("doc_id", "part", F.sha2("text", 256).alias("digest"), F.expr(mask).alias("mask"))


def _fold(letters: str) -> Column:
    """For a cell (mask, n, good, toxic): one struct of MEASURES per order of the filters and step.

    Each order is folded with the mask of the filters met so far; a document is gone once it failed one of them.
    """
    places = range(len(letters))
    orders = "array(" + ", ".join(f"array({', '.join(map(str, o))})" for o in permutations(places)) + ")"
    fails, gone, only = "(mask & shiftleft(1, f)) != 0", "(mask & met.bits) != 0", "mask = shiftleft(1, f)"
    runs = 1
    for k in places:
        runs *= k + 1
    values = {
        "kept": f"if({fails} or {gone}, 0L, n)", "removed": f"if({fails} and not {gone}, n, 0L)", "redundant": f"if({fails} and {gone}, n, 0L)",
        "unique_fails": f"if({only}, n, 0L)", "good_lost": f"if({fails} and not {gone}, good, 0L)", "toxic_lost": f"if({fails} and not {gone}, toxic, 0L)",
        # Each of a document's failed filters comes first in the same number of orders.
        "shapley": f"if({fails}, n * {runs} div bit_count(mask), 0L)",
    }
    step = "named_struct(" + ", ".join(f"'{name}', {value}" for name, value in values.items()) + ")"
    kind = "array<struct<" + ",".join(f"{name}:bigint" for name in values) + ">>"
    return F.expr(f"""flatten(transform({orders}, o -> aggregate(o, named_struct('bits', 0, 'steps', cast(array() as {kind})),
        (met, f) -> named_struct('bits', met.bits | shiftleft(1, f), 'steps', concat(met.steps, array({step}))), met -> met.steps)))""")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effects of five filters (TEXT_FILTERS, and E: a copy of a smaller doc_id's text) per part, order and step.

    One row, zeros included, per value of the part column, filter_order (all orders of ABCDE) and step from 1,
    which stands for the filter at that place.  kept, removed and redundant count documents that are left after
    it, that it removes, and that fail it but are gone.  unique_fails counts those that fail no other filter;
    good_lost and toxic_lost count the removed ones labelled so; shapley adds up what the filter removes in all orders.

    Null texts are empty and null parts are "".  Rows with the same doc_id and text are no copies of each
    other, and a row without doc_id is neither copy nor original.  An empty table gives no rows.  Documents
    are first counted per part and mask, so at most 32 cells a part are folded however many documents it
    holds.  Copies are found by the first doc_id of each digest, and joined by doc_id, so no text is a hot key.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "filter-audit")
    failed_filters(docs, part).write.parquet(f"{folder}/masks")
    rows = spark.read.parquet(f"{folder}/masks")
    letters = "".join(TEXT_FILTERS) + COPY_FILTER
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    judged = rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    cells = (judged.withColumn("mask", F.col("mask") + F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).groupBy("part", "mask")
             .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))
    added = ", ".join(f"'{m}', a.{m} + b.{m}" for m in MEASURES)
    merged = (cells.select("part", _fold(letters).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))
              .select("part", F.expr(f"aggregate(slice(cells, 2, size(cells)), cells[0], (x, y) -> zip_with(x, y, (a, b) -> named_struct({added})))").alias("steps")))
    names = F.array(*[F.lit("".join(o)) for o in permutations(letters)])
    return (merged.select("part", F.posexplode("steps").alias("at", "of"))
            .select("part", F.element_at(names, F.expr(f"cast(at div {len(letters)} + 1 as int)")).alias("filter_order"),
                    F.expr(f"cast(at % {len(letters)} + 1 as int)").alias("step"), *[F.col(f"of.{m}") for m in MEASURES]))
