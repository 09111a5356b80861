"""Readers for each kind of raw execution metadata, and their conversion into run events."""
