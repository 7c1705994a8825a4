"""Build, maintain and query the star schema of a music streaming app on Apache Spark."""

__version__ = "0.1.0"
