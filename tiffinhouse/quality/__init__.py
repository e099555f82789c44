"""Data quality checks, the quarantine for invalid orders, and audits of rows lost in loads and joins."""
