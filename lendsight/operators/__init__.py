"""DataFrame building blocks: ingest, scoring, rollup, changes and skew-safe helpers."""
