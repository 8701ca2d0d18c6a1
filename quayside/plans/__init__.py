"""Batch jobs: each reads its input, applies operators and writes to the sinks it is given."""
