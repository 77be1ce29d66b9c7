"""General-purpose DataFrame operators that handle data skew and contain no eye-tracking logic."""
