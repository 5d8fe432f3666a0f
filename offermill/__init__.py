"""PySpark analytics for dirty marketplace offers, with seeded test data generation."""

__version__ = "0.1.0"
