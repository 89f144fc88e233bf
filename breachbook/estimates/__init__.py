"""Sketches, sampling and statistics for assessing the reliability of raw means."""
