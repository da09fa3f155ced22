"""Structured Streaming versions of the jobs.

The feeds (clickstream, widget contents, deal views) arrive continuously and
rows can be late by any amount, while the results need exact distinct counts
and whole deal-day totals.  Spark's streaming aggregations cannot keep exact
distinct counts, and a watermark would drop late rows, so every job here uses
one pattern in ``foreachBatch``:

1. land the micro-batch's rows under ``landed/<feed>/batch_id=<id>`` (an
   overwrite, so a replayed batch lands the same files again),
2. find the event days the batch touched,
3. recompute those days from everything landed so far with the batch
   operators, and replace those day partitions of the output table.

The streaming checkpoint records progress, and steps 1-3 are idempotent, so a
restart after a failure anywhere neither loses nor repeats rows.
"""
