"""Reading, cataloguing, compacting, restoring and auditing the archive of versioned files."""
