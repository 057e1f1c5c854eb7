"""Structured Streaming versions of the serving jobs.

Every query is checkpointed and writes through ``foreachBatch`` into tables
keyed by the micro-batch id (dynamic partition overwrite), so a batch that
is replayed after a failure replaces its own output: a restart neither
loses nor double-counts input.  Final figures are read back from those
tables (sums of per-batch partial counts, or the latest value per key).
"""
