"""Read replies, spans, messages and progress from recorded model runs.

Each trace is one row. Large payloads are summarized at scan time; a single shuffle by trace ID then removes
duplicates, and all per-trace windows and aggregations reuse that partitioning.
"""
