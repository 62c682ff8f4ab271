"""Batch jobs over documents, graphs and captured item feeds."""
