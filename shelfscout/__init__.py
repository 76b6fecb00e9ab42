"""Catalogue search on Spark: load and index products, and run search requests in batch."""

from shelfscout.config import ConfigMismatchError, TextConfig

__all__ = ["ConfigMismatchError", "TextConfig"]
