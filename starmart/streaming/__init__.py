"""Structured Streaming jobs: order lines arrive as files; headers and dimensions are static."""
