"""Structured Streaming jobs that keep keyed tables, sessions and funnels current."""
