"""Data quality: declarative mart checks, source profiling and raw data audits."""
