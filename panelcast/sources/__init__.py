"""I/O for source tables, raw input files, intermediate tables and tables that support upserts."""
