"""Exact analyses of the typed archive that go beyond the twelve standard reports."""
