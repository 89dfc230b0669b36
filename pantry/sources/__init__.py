"""Readers and writers for the recipe tables."""
