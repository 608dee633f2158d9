"""Jobs: each reads the platform's tables from a base folder, applies the
operators with the run's parameters and returns the resulting DataFrame."""
