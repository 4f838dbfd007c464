"""Schemas and readers for the operational database and the landing zone."""
