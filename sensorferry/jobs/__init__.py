"""Batch job entry points. Each reads its inputs, writes its outputs and reports the results."""
