"""Estimators and models built on ``pyspark.ml``."""
