"""Structured Streaming jobs: current state, per-snapshot KPIs, refresh, dump intake."""
