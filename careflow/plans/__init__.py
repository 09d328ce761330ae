"""End-to-end jobs: read the tables, build flows, run one analysis."""
