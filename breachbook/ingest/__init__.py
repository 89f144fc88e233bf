"""Load, validate and sync CSV deliveries into typed tables, and export tables back to CSV."""
