"""DataFrame operators: ingest parsers, models, dashboard analytics, checks."""
