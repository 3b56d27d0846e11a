"""Raw table readers and storage for pipeline outputs."""
