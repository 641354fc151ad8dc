"""Rules on image location text, as built-in column expressions.

A location is remote when it starts with ``http://`` or ``https://``; the
test is case-sensitive and nothing is trimmed. Every other location is a file
path, normalised to a ``file:/`` URI when it has a recognised form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REMOTE_PREFIXES = ("http://", "https://")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_remote(location) -> Column:
    """True for ``http://``/``https://`` locations; NULL for a NULL location."""
    loc = _col(location)
    return loc.startswith(REMOTE_PREFIXES[0]) | loc.startswith(REMOTE_PREFIXES[1])


def is_blank(location) -> Column:
    """True for a NULL, empty or white-space-only location."""
    loc = _col(location)
    return loc.isNull() | loc.rlike(r"^\s*$")


def url_host(location) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    loc = _col(location)
    return F.when(loc.contains("://"), F.lower(F.regexp_extract(loc, r"://([^/?#]*)", 1)))


def file_uri(location) -> Column:
    """Normalise a local location to ``file:/x``.

    ``/x`` and ``file:///x`` become ``file:/x``, ``file:/x`` stays, and any
    other text (relative paths, other schemes, padded text) gives NULL.
    """
    loc = _col(location)
    return (
        F.when(loc.startswith("file:///"), F.concat(F.lit("file:/"), F.substring(loc, 9, 1 << 30)))
        .when(loc.startswith("file:/"), loc)
        .when(loc.startswith("/"), F.concat(F.lit("file:"), loc))
    )


def location_problem(location) -> Column:
    """First problem of a location before enrichment, NULL for a usable one.

    ``null_location``, ``blank_location``, ``unsupported_scheme`` (has ``://``
    but is not http, https or file) or ``relative_path``.
    """
    loc = _col(location)
    has_scheme = loc.contains("://")
    known_scheme = loc.startswith("http://") | loc.startswith("https://") | loc.startswith("file:")
    return (
        F.when(loc.isNull(), F.lit("null_location"))
        .when(loc.rlike(r"^\s*$"), F.lit("blank_location"))
        .when(has_scheme & ~known_scheme, F.lit("unsupported_scheme"))
        .when(~has_scheme & ~loc.startswith("/") & ~loc.startswith("file:"), F.lit("relative_path"))
    )


def has_dotdot_segment(path) -> Column:
    return F.array_contains(F.split(_col(path), "/"), "..")
