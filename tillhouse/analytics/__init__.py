"""Business reports and models built on the silver tables."""
