"""Incremental master and reports over order lines read as a stream."""
