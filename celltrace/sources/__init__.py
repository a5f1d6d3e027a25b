"""Readers of the landing folder, manifest, dictionary and catalog tables."""
