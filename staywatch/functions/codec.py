"""Byte-level codecs of the stay topics, as Column expressions.

Message keys are the target partition number as four bytes, big-endian, two's
complement. Payloads are UTF-8 text. Both directions stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def utf8_text(payload: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(payload.cast("string"))


def is_utf8(payload: Column) -> Column:
    """True when the bytes are valid UTF-8; null for a null payload."""
    return F.is_valid_utf8(payload.cast("string"))


def int_key(key: Column, strict: bool = True) -> Column:
    """A 4-byte big-endian signed key as INT.

    Null stays null. Any other length raises an error when ``strict``, and
    gives null otherwise.
    """
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")
    bad_length = F.concat(
        F.lit("message key is not 4 bytes but "), F.octet_length(key).cast("string")
    )
    other = F.raise_error(bad_length) if strict else F.lit(None)
    return F.when(key.isNull(), F.lit(None).cast("int")).when(
        F.octet_length(key) == 4, signed
    ).otherwise(other.cast("int"))


def key_bytes(number: Column) -> Column:
    """An integer as 4 bytes, big-endian, two's complement (-1 becomes FFFFFFFF)."""
    low32 = F.pmod(number.cast("bigint"), F.lit(_TWO_32))
    return F.unhex(F.lpad(F.hex(low32), 8, "0"))


def session_payload(name: Column, gender: Column, stay: Column) -> Column:
    """UTF-8 bytes of ``name,gender,stay`` with the stay in plain decimal."""
    return F.encode(F.concat(name, F.lit(","), gender, F.lit(","), stay.cast("string")), "UTF-8")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")
