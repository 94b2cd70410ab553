"""Reusable DataFrame operators: normalisation, merges, checks and global ranks."""
