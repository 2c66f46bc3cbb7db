"""Reference SQL for queries whose result plain SQL can state.

Each file is named for the query it checks and runs on DuckDB over the raw tables
registered as views under their own names.  Tests compare the Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final table equals a batch query over every row read.
SAME_AS_BATCH = {
}


def reference_sql() -> dict:
    """Query name -> SQL text, for every .sql file in this package and the streaming
    jobs that end equal to one of them."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    for stream, batch in SAME_AS_BATCH.items():
        if batch in out:
            out[stream] = out[batch]
    return dict(sorted(out.items()))
