"""Structured Streaming jobs that keep stored tables up to date.

These jobs accept arbitrarily late data, so they set no watermark. Their state is one narrow row per
ID or key, held in the RocksDB state store configured by `build_session`. Each micro-batch is
written under its own batch ID, so replaying a batch after a restart is idempotent.
"""
