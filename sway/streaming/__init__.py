"""Incremental jobs that keep ratings and influence current as reviews arrive."""
