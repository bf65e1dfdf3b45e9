"""Recommendation analytics on Spark.

Turns logs of user actions into weighted ratings, profiles them, fits
alternating-least-squares factor models, recommends unseen items, finds
similar items and measures prediction and ranking quality. Every operator
takes and returns DataFrames; the caller owns the SparkSession.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
