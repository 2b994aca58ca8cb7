"""Batch jobs. Each reads its inputs, applies operators, and writes to the caller's target path."""
