"""Sales marts, reports, data quality checks, change feeds and models on Apache Spark."""

__version__ = "0.1.0"
