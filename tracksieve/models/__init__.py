"""Classifier training, validation and inspection with Spark ML."""
