"""Jobs that maintain the persisted layers: merges, builds and end-to-end runs."""
