"""Import, enrich and match video catalogs with Apache Spark."""

__version__ = "0.1.0"
