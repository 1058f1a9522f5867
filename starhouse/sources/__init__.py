"""Reading the source tables, storage for published tables and snapshots."""
