"""Time series, device histories and models built on cleaned readings."""
