"""Multi-step plans: the set-based ingest, the restartable ingest and the forecast."""
