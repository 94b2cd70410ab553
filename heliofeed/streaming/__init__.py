"""Continuous versions of the loads and of the live feed."""
