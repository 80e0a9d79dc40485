"""Spark jobs for credit-risk feature engineering, model tuning and scoring."""

__version__ = "0.1.0"
