"""Readers for inputs and external systems, and publishers for output tables."""
