"""Model-based dynamic pricing for an e-commerce platform, built on Apache Spark."""

__version__ = "0.1.0"
