"""Two-stage track recommendation on Spark: filter with a classifier, then rank by engagement."""

__version__ = "0.1.0"
