"""JSON arrays that fill a whole text, such as a feed response or a published file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed.functions.json_fields import is_object, whole_json


def json_array(text: Column | str, element: T.DataType) -> Column:
    """The elements of a text that is one JSON array from start to end, else NULL.

    With a struct as ``element``, elements that are no objects are skipped, and
    a field whose value does not fit its type is NULL without harm to the others.
    """
    parsed = whole_json(F.col(text) if isinstance(text, str) else text)
    return F.when(F.schema_of_variant(parsed).startswith("ARRAY"), _typed(parsed, "$", T.ArrayType(element)))


def _typed(value: Column, path: str, kind: T.DataType) -> Column:
    """The part of a VARIANT at ``path`` as a value of type ``kind``; NULL where it does not fit."""
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, path, "array<variant>")
        if isinstance(kind.elementType, T.StructType):
            return F.transform(F.filter(items, is_object), lambda item: _typed(item, "$", kind.elementType))
        return F.transform(items, lambda item: _typed(item, "$", kind.elementType))
    if isinstance(kind, T.StructType):
        return F.struct(*[_typed(value, f"{path}.{field.name}", field.dataType).alias(field.name) for field in kind.fields])
    return F.try_variant_get(value, path, kind.simpleString())
