"""Health checks on the loaded tables, and the pass/fail verdict at the end of the daily job."""
