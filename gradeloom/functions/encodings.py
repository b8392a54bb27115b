"""Transcode exports that were saved in a legacy single-byte encoding."""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, is_valid_utf8, translate, when

_REPLACEMENT_CHAR = "\ufffd"


def transcode_to_utf8(content: Column, encoding: str) -> Column:
    """Bytes in ``encoding``, such as ``windows-1252``, as UTF-8.

    They stay as they are if they are UTF-8 already, or if one of them is undefined in ``encoding``.
    """
    decoder_cls = codecs.getincrementaldecoder(encoding)
    char_map = {
        chr(byte): decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    }
    if any(len(char) != 1 for char in char_map.values()):
        raise ValueError(f"{encoding} is not a single-byte encoding")
    replacements = {byte: char for byte, char in char_map.items() if byte != char}
    text = translate(
        decode(content, "ISO-8859-1"),
        "".join(replacements),
        "".join(replacements.values()),
    )
    keep_original = is_valid_utf8(content.cast("string")) | text.contains(
        _REPLACEMENT_CHAR
    )
    return when(keep_original, content).otherwise(text.cast("binary"))
