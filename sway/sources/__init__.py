"""Readers and writers for the review site's exports and hand-off files."""
