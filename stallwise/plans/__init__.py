"""The marketplace's jobs, from raw tables to ledgers, features, metrics and reports."""
