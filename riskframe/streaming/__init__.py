"""Jobs that take in rows as they arrive."""
