"""Data quality checks on landed and warehouse data. They report and warn, but never fail a load."""
