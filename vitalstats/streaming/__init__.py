"""Structured Streaming jobs over a feed of registration files."""

from vitalstats.streaming.counts import registration_counts, run_registration_counts

__all__ = ["registration_counts", "run_registration_counts"]
