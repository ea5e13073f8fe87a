"""Structured Streaming jobs that incrementally update stored tables as records arrive.

Feeds can arrive days late and no records may be dropped, so there are no watermarks. State for the
large feeds is kept in partitioned Parquet, where inactive days and buckets need no processing,
instead of in a state store that would retain every booking and bag forever. Each ``build_*_writer``
function returns a writer for the caller to set a trigger on and start. Batch replays are idempotent.
"""
