"""Jobs composed from the operators: ingest, publish, backfill, forecast, and the named queries."""
