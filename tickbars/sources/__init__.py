"""Readers and writers at the edges: provider responses, landing zone, raw table."""
