"""App log pipelines: fact tables, window aggregates, sessions, visitors and reports."""
