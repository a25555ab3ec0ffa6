"""Event-time analytics over captured and live message topics, built on Spark DataFrames.

The package turns raw topic messages (bytes, as a topic consumer receives them) into typed
records, computes tumbling-window sums and hourly maxima under reproducible watermark rules,
reports late and dirty data, joins events with the configuration known when they arrived and
delivers records in fixed-size, restart-safe batches.

Layout:
    sources/    reading captured topics, live topic options and consumer-group positions
    functions/  Column-level helpers: text decoding, strict JSON fields, time formats
    operators/  DataFrame-to-DataFrame operators (parsing, windows, watermarks, config, ...)
    plans/      named queries that read a folder of tables and compose the operators
    streaming/  Structured Streaming jobs with checkpointed, idempotent sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
