"""Maintain stored tables and summaries as new batches, corrections and late reports arrive."""
