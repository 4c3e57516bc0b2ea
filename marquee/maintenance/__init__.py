"""Table maintenance jobs: upserts, backfills, compaction and archiving."""
