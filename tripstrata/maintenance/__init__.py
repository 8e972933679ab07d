"""Table maintenance jobs for repair, backfill, compaction and retention."""
