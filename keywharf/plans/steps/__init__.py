"""Individual pipeline steps, each runnable in isolation to inspect its effect on a table."""
