"""Streaming jobs on Spark's own sinks and state: stored arrivals, running aggregates and a watermarked week."""
