"""Load, validate and analyse monthly electricity-generation capacity per municipality on Spark."""

__version__ = "0.1.0"
