"""Pipelines: the cleaning jobs of each feed and the gold marts built on them."""
