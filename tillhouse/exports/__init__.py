"""File exports for downstream systems: partitioned feeds and model results."""
