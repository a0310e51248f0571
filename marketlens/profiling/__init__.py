"""Data profiling for the commerce tables: missing values, frequencies, distributions, correlations and samples."""
