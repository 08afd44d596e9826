"""Flight-delay analytics on Spark: clean on-time exports, train a delay model, score and report."""

__version__ = "0.2.0"
