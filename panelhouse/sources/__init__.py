"""Readers for the landing zone, and readers and writers for stored tables."""
