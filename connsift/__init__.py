"""Data preparation, feature selection, training and evaluation for network intrusion detection on Spark."""

__version__ = "0.1.0"
