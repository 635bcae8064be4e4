"""Equipment-health analytics on Spark.

Split sensor histories into machine runs, clean and profile them, train
remaining-useful-life and failure models, score readings in batch or as a
stream, and keep the fleet's state for monitoring -- all as DataFrame,
MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
