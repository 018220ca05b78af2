"""End-to-end jobs: each reads raw tables and returns the resulting DataFrame."""
