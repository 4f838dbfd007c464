"""Data quality rules for every table, and reports on rule violations."""
