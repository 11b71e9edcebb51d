"""Readers for stored tables, raw JSON API pages and manually maintained CSV files."""
