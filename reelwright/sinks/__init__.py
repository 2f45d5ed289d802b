"""Writers for output files and for tables persisted between job runs."""
