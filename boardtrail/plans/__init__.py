"""End-to-end jobs that read from sources, compose operators and write tables and files."""
