"""Readers for the log topic, the archive and the dimension tables.

Every reader passes an explicit schema; nothing is inferred.
"""

from __future__ import annotations


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
