"""Ingest raw ranked lists and item responses into the lake as cleaned stories."""
