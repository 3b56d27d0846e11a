"""Audits for issues the declared data tests miss: malformed, dropped and miscounted rows."""
