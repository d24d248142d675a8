"""ETL jobs: each reads a source, applies operators and publishes to a warehouse."""
