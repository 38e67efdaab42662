"""Comment tree and author reply graph analyses."""
