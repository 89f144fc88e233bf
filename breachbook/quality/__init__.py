"""Data quality: file and incident deduplication, field and sender profiling, and label cleanup."""
