"""Spark jobs that transform raw public statistics into analytics tables."""
