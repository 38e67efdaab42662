"""Low-cost approximate aggregates from fixed-size sketches, for dashboards on a very large lake."""
