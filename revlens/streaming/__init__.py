"""Structured Streaming forms of the ingest, annotation and monthly-count jobs.

All three run with ``trigger(availableNow=True)``: each start processes what has landed since
the last run and stops, so a schedule of runs replaces an always-on cluster. Progress lives in
the query's checkpoint folder, so a restart resumes without loss or repeats. Sinks write each
micro-batch into a new attempt folder under ``batch_id=N`` and readers keep the newest attempt
of each batch, so a replayed batch counts once and nothing is ever deleted (exactly-once
results on top of at-least-once delivery).
"""
