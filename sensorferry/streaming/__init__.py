"""Streaming entry points. All jobs retain late-arriving rows and resume from a checkpoint."""
