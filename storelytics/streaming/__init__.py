"""Structured Streaming jobs over the clickstream and order lines.

Every job deduplicates events by event_id under an event-time watermark that
is longer than the longest arrival delay, so late events are counted and
replays are not. Results go to batch-versioned tables (see ``sinks``), which
makes each micro-batch write idempotent when a batch is replayed after a
failure, and each job resumes from its checkpoint.
"""
