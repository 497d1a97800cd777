"""Profile, validate, enrich and model product reviews and catalogs on Apache Spark."""

__version__ = "0.1.0"
