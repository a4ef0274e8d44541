"""Strict parsing of JSON arrays with mixed-type elements.

``from_json`` is lenient in two ways that matter for untrusted input. It ignores trailing content
after the first value, and it coerces any value to a string, so ``"5"`` and ``5`` look the same.
This module preprocesses the text to prevent both: it appends a sentinel that is only reached if
the document is complete, and prefixes each JSON string with a marker that identifies its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from fareloom.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, bind, strict_cast

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'((?s)[^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_JSON_NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE]{INTEGER_PATTERN})?"
_MARKER = "'"
_END_SENTINEL = "end"


def parse_json_array(text: Column) -> Column:
    """Return the elements of ``text`` if it is exactly one valid JSON array, otherwise null.

    The elements are opaque; decode them with the other functions in this module.
    """
    marked_text = F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_MARKER}$1')
    # The sentinel is the only unmarked string, so the input cannot spoof it.
    document = F.concat(F.lit("["), marked_text, F.lit(f', ["{_END_SENTINEL}"]]'))
    return bind(
        F.from_json(document, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: F.when(
            F.get(parsed, 1) == F.array(F.lit(_END_SENTINEL)), F.get(parsed, 0)
        ),
    )


def is_object(element: Column) -> Column:
    """Check whether an element is a JSON object."""
    return element.startswith("{")


def as_array(element: Column) -> Column:
    """Parse an element as a nested array, returning null if it is not an array."""
    return F.when(element.startswith("["), F.from_json(element, "array<string>"))


def as_struct(element: Column, field_names: list[str]) -> Column:
    """Parse an object's named fields into a struct of elements. Duplicate keys use the last value."""

    def build_schema(prefix: str) -> StructType:
        return StructType(
            [StructField(prefix + name, StringType()) for name in field_names]
        )

    return F.from_json(element, build_schema(_MARKER)).cast(build_schema(""))


def as_scalar(element: Column, data_type: DataType) -> Column:
    """Cast an element to a string, integral or other numeric type; null on a JSON type mismatch."""
    if isinstance(data_type, StringType):
        return F.when(
            element.startswith(_MARKER), F.substr(element, F.lit(len(_MARKER) + 1))
        )
    return strict_cast(
        element,
        (
            INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _JSON_NUMBER_PATTERN
        ),
        data_type,
    )


def as_source_text(element: Column) -> Column:
    """Return an element as readable text for reporting, with string markers removed."""
    unmarked_text = F.regexp_replace(
        element, f'"{_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return F.coalesce(as_scalar(element, StringType()), unmarked_text)
