"""Readers for Parquet tables, dump folders and live search clusters."""
