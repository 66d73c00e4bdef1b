"""Credit-risk and lending-decision analytics on Spark: from raw loan extracts to default models and policies."""

__version__ = "0.1.0"
