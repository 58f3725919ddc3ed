"""Quote archive maintenance: consolidation, backfill, compaction, retention and price history."""
