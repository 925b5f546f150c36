"""Writers: the day-partitioned history with keyed upserts, and whole-table replaces."""
