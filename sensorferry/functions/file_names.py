"""Dump file naming conventions and path-safe name escaping."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    md5,
    replace,
    right,
    url_decode,
    url_encode,
    when,
)

from sensorferry.functions.columns import to_column

DUMP_SUFFIX = ".json"

# File systems limit names to 255 bytes. The truncation marker never occurs in an escaped name.
_MAX_NAME_LENGTH = 240
_TRUNCATION_MARKER = "!"


def is_dump(
    file_name: Column | str,
    allow: Collection[str] | None = None,
    deny: Collection[str] = (),
) -> Column:
    """Check whether a file is a top-level ``.json`` file that passes the allow and deny lists.

    Listed names match literally. ``allow=None`` allows all files, and an empty list allows none.
    """
    name = to_column(file_name)
    condition = name.endswith(DUMP_SUFFIX) & ~name.contains("/")
    if allow is not None:
        condition &= name.isin(list(allow))
    if deny:
        condition &= ~name.isin(list(deny))
    return condition


def dump_name(index: Column | str) -> Column:
    """Return the dump file name for an index."""
    return concat(index, lit(DUMP_SUFFIX))


def index_of_dump(file_name: Column | str) -> Column:
    """Return the index name for a dump file by stripping the ``.json`` suffix."""
    return left(file_name, length(file_name) - len(DUMP_SUFFIX))


def escape_name(name: Column | str) -> Column:
    """URL-encode a name, using ``~`` for ``%``, so it is stable across file systems and locales."""
    encoded = replace(url_encode(name), lit("*"), lit("%2A"))
    return replace(encoded, lit("%"), lit("~"))


def folder_name(name: Column | str) -> Column:
    """Return the escaped name, or its hash and suffix if it is too long for a file system."""
    escaped = escape_name(name)
    truncated = concat(
        lit(_TRUNCATION_MARKER), md5(name), escape_name(right(name, lit(16)))
    )
    return when(length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(truncated)


def is_truncated(folder: Column) -> Column:
    """Check whether a :func:`folder_name` was truncated, making the original name unrecoverable."""
    return folder.startswith(_TRUNCATION_MARKER)


def unescape_name(escaped: Column | str) -> Column:
    """Decode a name produced by :func:`escape_name`."""
    return url_decode(replace(to_column(escaped), lit("~"), lit("%")))
