"""Storage plans: stored tables, report views and merges."""
