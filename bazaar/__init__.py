"""Commerce analytics on PySpark: an online shop's reads and writes as whole-table Spark jobs."""

__version__ = "0.1.0"
