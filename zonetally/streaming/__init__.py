"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and returns its writer; the caller sets the checkpoint and
trigger. Batch writes are idempotent, so a job restarted from its checkpoint neither loses nor
duplicates data. No job sets a watermark, because late-arriving data is essential to
reconciliation and must not be dropped.
"""
