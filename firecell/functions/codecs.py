"""Text codecs used by the transform and arrival paths, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE64_ALPHABET_OUTSIDE = r"[^A-Za-z0-9+/=]"
PADDED_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def base64_clean(text: Column) -> Column:
    """Drop every character outside the base64 alphabet (line breaks, spaces)."""
    return F.regexp_replace(text, BASE64_ALPHABET_OUTSIDE, "")


def is_padded_base64(clean: Column) -> Column:
    """Length a multiple of 4 with padding only at the end."""
    return clean.rlike(PADDED_BASE64)


def base64_to_text(clean: Column) -> Column:
    """Decode validated base64 to a string holding the raw bytes.

    The bytes are not checked here; test them with ``F.is_valid_utf8``.
    """
    return F.unbase64(clean).cast("string")


def text_to_base64(text: Column) -> Column:
    """UTF-8 bytes of ``text`` in base64 on one line (Spark wraps at 76 chars)."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes to bytes read as UTF-8, leaving ``+`` and any
    ``%`` that is not followed by two hex digits as they are."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.try_url_decode(escaped)
