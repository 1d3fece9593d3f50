"""Whole plans: the star build from raw sources, the load, and stored outputs."""
