"""Strict parsers for numeric text fields. Unlike a cast, they reject ``nan``, ``1d``, ``0x1f``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.functions.numbers import is_finite

# Regex patterns for whitespace, integers and numbers in the input files.
SPACE = r"[ \t\r\n]"
INTEGER = r"[+-]?[0-9]{1,18}"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{SPACE}*+(?:{pattern}){SPACE}*+\z")


def is_blank(text: Column) -> Column:
    """Return true for null, empty and whitespace-only strings."""
    return text.isNull() | matches(text, "")


def to_integer(text: Column) -> Column:
    """Parse a field as an integer, returning null if it is invalid."""
    return F.when(matches(text, INTEGER), text.try_cast("long"))


def to_number(text: Column) -> Column:
    """Parse a field as a finite double, returning null if it is invalid."""
    value = text.try_cast("double")
    return F.when(matches(text, NUMBER) & is_finite(value), value)


def split_tokens(text: Column) -> Column:
    """Split a string on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")
