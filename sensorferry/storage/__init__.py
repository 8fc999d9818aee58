"""Folders and tables on shared storage, with atomic writes that never expose partial output."""
