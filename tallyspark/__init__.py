"""Counting at scale on Spark: words in text, triangles in graphs and items in streams."""

__version__ = "0.1.0"
