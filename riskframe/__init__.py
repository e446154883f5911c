"""Credit-risk features, models and scoring on Apache Spark."""

__version__ = "0.2.0"
