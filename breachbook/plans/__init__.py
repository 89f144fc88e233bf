"""The twelve standard analyses, with their input policies, report layouts and execution logic."""
