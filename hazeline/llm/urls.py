"""Column expressions that extract URL components and tolerate malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``.

    The host, path and query are all empty strings if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return _extract_part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string up to ``#``, including the leading ``?``."""
    return _extract_part(url, 3)


def _extract_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
