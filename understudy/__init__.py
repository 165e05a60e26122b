"""Profile tables and generate relational synthetic data from them on Apache Spark."""

__version__ = "0.1.0"
