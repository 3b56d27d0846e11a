"""Bronze, Silver and Gold tables of a short-stay lodging marketplace, built with PySpark."""

__version__ = "0.1.0"
