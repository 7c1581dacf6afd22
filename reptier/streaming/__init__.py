"""Structured Streaming jobs that keep the rank and KPI tables current as facts arrive."""
