"""The payment message log: records with binary key and value.

Decoding turns both into text.  Bytes that are not valid UTF-8 are replaced
with U+FFFD so downstream text functions and writers never see invalid
strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """Binary to text, invalid UTF-8 replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def decode_messages(records: DataFrame) -> DataFrame:
    """Keep only the record's key and value, decoded as UTF-8 text."""
    return records.select(utf8_text(F.col("key")).alias("key"),
                          utf8_text(F.col("value")).alias("value"))
