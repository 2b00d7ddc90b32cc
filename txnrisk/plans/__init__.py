"""End-to-end batch jobs that chain operators and write tables, reports and bundles."""
