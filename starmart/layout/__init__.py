"""Physical layout of the star schema: monthly partitioning, compaction, co-location and distribution across slices."""
