"""Feature engineering, model validation and ensembling for tabular data on Apache Spark."""

__version__ = "0.1.0"
