"""Reusable relational operators that Spark lacks as single calls."""
