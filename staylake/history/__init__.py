"""SCD Type 2 history of listings and hosts, and the queries built on it."""
