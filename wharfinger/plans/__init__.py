"""DataFrame transformations that define each table and report. Nothing in this package writes output."""
