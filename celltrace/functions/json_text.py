"""JSON text made ready for parsing where parsing would change or refuse a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NOT_A_NUMBER = r"NaN|-?Infinity"
_VALUE_END = r"(?=\s*+[,}\]])"
#: What stands between bare values: names, strings, brackets, true, false and null.
_BETWEEN = r'(?:[^"0-9NI-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
_MARK = "\x01"  # not allowed inside JSON text


def numbers_as_written(text: Column | str) -> Column:
    """JSON text with every bare number, NaN and Infinity turned into a string of the same spelling.

    Each match starts where the last one ended and skips whole strings, so texts are only taken apart where a number is.
    """
    return F.regexp_replace(text, rf"\G({_BETWEEN})({_NUMBER}|{_NOT_A_NUMBER}){_VALUE_END}", '$1"$2"')


def standard_json(text: Column) -> Column:
    """JSON text with bare NaN and Infinity, which the standard does not know, turned into null."""
    marked = F.regexp_replace(text, f"{_STRING}|(?:{_NOT_A_NUMBER}){_VALUE_END}", f"$1{_MARK}")
    return F.replace(F.replace(marked, F.lit(f'"{_MARK}'), F.lit('"')), F.lit(_MARK), F.lit("null"))
