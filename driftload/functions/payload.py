"""Payload bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Payload bytes as UTF-8 text, each maximal ill-formed byte sequence replaced by U+FFFD.

    Nothing else changes: a byte-order mark, CR/LF and surrounding spaces stay.
    """
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    """True when the payload bytes are valid UTF-8, so decoding replaced nothing."""
    return F.is_valid_utf8(payload.cast("string"))


def byte_length(payload: Column) -> Column:
    """Length of a binary payload in bytes."""
    return F.octet_length(payload)
