"""Storage on a shared file system: scratch tables, marker files and tables with upsert support."""
