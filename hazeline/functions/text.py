"""String comparison, replacement and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ignores case, accents and superscript or subscript forms of digits. Whitespace is significant.
CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def loose(text: Column | str) -> Column:
    """Collate names or emails to ignore case and accents in filters, joins and grouping."""
    return F.collate(text, CASE_ACCENT_INSENSITIVE_COLLATION)


def replace_first(text: Column | str, old: str, new: str = "") -> Column:
    """Replace only the first occurrence of the literal ``old`` with ``new``."""
    return F.regexp_replace(text, rf"(?s)\A(?<head>.*?)\Q{old}\E", "${head}" + new)


def stable_id(namespace: str, *keys: Column | str) -> Column:
    """Hash ``namespace`` and ``keys`` to a deterministic 32-character id for idempotent retries."""
    key_strings = [
        (F.col(key) if isinstance(key, str) else key).cast("string") for key in keys
    ]
    return F.md5(
        F.concat_ws(
            ":", F.lit(namespace), *map(F.octet_length, key_strings), *key_strings
        )
    )


def get_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))
