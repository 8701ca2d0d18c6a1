"""Writers for catalog tables, day partitions, cell stores and plain files."""
