"""Domain-agnostic DataFrame operators: data quality rules, deduplication, joins and spans."""
