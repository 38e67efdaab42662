"""Story, domain, author and topic trends across daily snapshots."""
