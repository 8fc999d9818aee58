"""Audit reports for dump profiling, cleaning impact and transfer reconciliation."""
