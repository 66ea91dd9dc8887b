"""Data sources and sinks: job boards, the raw archive, file stores and Parquet tables."""
