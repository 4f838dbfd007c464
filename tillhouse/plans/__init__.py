"""Table definitions and build jobs for the bronze, silver and gold layers."""
