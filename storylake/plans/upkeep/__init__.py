"""Data quality checks for the story table and maintenance of its derived tables."""
