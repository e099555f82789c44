"""A PySpark data warehouse for food delivery that builds marts, labels and forecasts from raw CSV files."""

__version__ = "0.1.0"
