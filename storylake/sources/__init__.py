"""I/O for input tables, date partitions, the catalog and incrementally maintained tables."""
