"""Structured Streaming jobs over raw change-capture streams.

Each job reads raw rows as they are extracted, keeps the winning version of
every key in Spark's checkpointed state store or in a log of its own, and writes
what changed through idempotent per-batch sinks. Current tables are read views over those change logs, so a restart
after a stop resumes from the checkpoint and a replayed batch overwrites
its own output instead of adding to it.
"""
