"""Column expressions shared by the jobs: time periods and zones, geometry, text."""
