"""Reusable DataFrame operators: ranking, sessions, merges, checks, nesting."""
