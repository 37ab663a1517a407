"""Reading raw tables with declared schemas, and storing derived tables."""
