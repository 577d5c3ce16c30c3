"""Composed jobs over the raw table, the landing zone and the fact store."""
