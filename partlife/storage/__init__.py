"""Storage layer: published releases, keyed tables, exports, catalog tables and scratch space."""
