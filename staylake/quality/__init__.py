"""Declarative data tests, the test runner and quarantine of invalid rows."""
