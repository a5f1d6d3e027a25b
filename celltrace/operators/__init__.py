"""Relational building blocks: shredding, mapping, cell lookups, silver expansion."""
