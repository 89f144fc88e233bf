"""Small exploratory queries, each demonstrating one operator or function."""
