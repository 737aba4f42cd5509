"""Multi-step jobs: ingest, publication, backfill and the per-query entry
points that read a tables folder."""
