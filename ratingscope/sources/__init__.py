"""Reading and writing: feed tables, landing lines, Parquet column groups and JSON exports."""
