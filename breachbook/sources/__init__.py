"""Table and CSV readers, line validation and result storage."""
