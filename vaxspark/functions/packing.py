"""Pack the texts of wide rows, so that a shuffle moves fewer bytes.

A row of many short texts takes an offset, a length and padding for each; as
one text it needs half the room.  What is unpacked equals what was packed to
the byte, and two packed values are equal only if the originals are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# BETWEEN parts the texts.  MARK and a letter stand for what can't be written
# as it is: these two characters, NULL, and bytes that aren't UTF-8.
BETWEEN, MARK = "\x01", "\x02"
UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def _written(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit(MARK), F.lit(MARK + "m")), F.lit(BETWEEN), F.lit(MARK + "b"))
    raw = F.concat(F.lit(MARK + "x"), F.hex(text))
    return F.when(text.isNull(), MARK + "n").when(~F.is_valid_utf8(text), raw).otherwise(plain)


def _read(part: Column) -> Column:
    plain = F.replace(F.replace(part, F.lit(MARK + "b"), F.lit(BETWEEN)), F.lit(MARK + "m"), F.lit(MARK))
    raw = F.unhex(F.substr(part, F.lit(3))).cast("string")
    return F.when(part == MARK + "n", None).when(part.startswith(MARK + "x"), raw).otherwise(plain)


def pack_texts(names: Sequence[str]) -> Column:
    """The text columns of these names as one text."""
    return F.concat_ws(BETWEEN, *(_written(F.col(name)) for name in names))


def unpack_texts(parts: Column, names: Sequence[str]) -> list[Column]:
    """The columns that were packed; ``parts`` is their text, split at ``BETWEEN``."""
    return [_read(parts[i]).alias(name) for i, name in enumerate(names)]


def pack_id(text: Column) -> Column:
    """An identifier as bytes: 17 if it is a UUID in small letters, else its
    own and one more."""
    uuid = F.concat(F.lit(b"\x01"), F.unhex(F.translate(text, "-", "")))
    return F.when(text.rlike(UUID), uuid).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpack_id(packed: Column) -> Column:
    rest = F.substr(packed, F.lit(2))
    uuid = F.regexp_replace(F.lower(F.hex(rest)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.substr(packed, F.lit(1), F.lit(1)) == F.lit(b"\x01"), uuid).otherwise(rest.cast("string"))
