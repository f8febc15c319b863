"""Film catalog analytics on Spark: loading, quality, reports, similarity and recommendations."""

__version__ = "0.1.0"
