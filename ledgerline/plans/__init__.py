"""Multi-step jobs that write tables into a dataset namespace."""
