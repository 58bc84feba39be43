"""Readers for snapshots and feeds, and writers for the Parquet tables that jobs maintain."""
