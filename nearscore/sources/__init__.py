"""Readers and writers: raw input tables, listing CSV files, business JSON
Lines, saved catalogue pages, and the partitioned table store."""
