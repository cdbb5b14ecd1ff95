"""End-to-end jobs: each reads the input tables from a root folder and
returns the result DataFrame of one query."""
