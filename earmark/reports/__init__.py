"""Reports over the feedback table. Each takes a DataFrame and returns a DataFrame."""
