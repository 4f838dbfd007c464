"""Table storage locations and idempotent writes."""
