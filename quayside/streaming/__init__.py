"""Structured Streaming jobs. All jobs resume from their checkpoints and retain late-arriving rows."""
