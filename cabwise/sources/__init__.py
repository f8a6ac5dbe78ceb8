"""Readers for the raw inputs: trip tables, CSV lines, pages, feeds, topics."""
