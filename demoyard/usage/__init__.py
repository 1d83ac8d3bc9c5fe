"""Demo usage analytics based on usage tracker hits."""
