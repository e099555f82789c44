"""Dashboard metrics and the JSON extracts that export the marts to the browser."""
