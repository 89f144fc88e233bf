"""Prepare text for training language models: filter, deduplicate, tokenize, pack and store it.

Nothing else in breachbook depends on this package.
"""
