"""Column expressions shared by the jobs: defensive parsing, padding, code tables."""
