"""Dashboard reports and analyses built on the marts and staging tables."""
