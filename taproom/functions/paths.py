"""File path columns that compare across scans and listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_key(path: Column, uri_encoded: bool) -> Column:
    """A file path without scheme and authority.

    Paths from ``input_file_name()`` are URI-encoded while listed paths are
    not, so the former are decoded first (a literal '+' is kept).
    """
    if uri_encoded:
        path = F.url_decode(F.regexp_replace(path, "\\+", "%2B"))
    return F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def directory_of(path: Column) -> Column:
    """The folder part of a file path."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)
