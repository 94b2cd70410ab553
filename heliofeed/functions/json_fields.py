"""Opaque JSON fields of feed records.

``instruments``, ``linkedEvents`` and ``sentNotifications`` arrive as JSON
text and are stored as text. A missing ``instruments`` is stored as the JSON
text ``null``; the other two stay SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instruments_text(c: Column | str = "instruments") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit("null"))


def whole_json(text: Column) -> Column:
    """The text as a VARIANT if all of it is one JSON value, else NULL.

    Spark's parser stops after the first value. So the text is parsed as the
    first element of an array that ends with a mark: with anything after the
    value, the mark is missing or in another place.
    """
    mark = "end of text"
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    ends = (F.try_variant_get(array, "$[1]", "string") == mark) & F.try_variant_get(array, "$[2]", "variant").isNull()
    return F.when(ends, F.try_variant_get(array, "$[0]", "variant"))


def is_object(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def linked_activity_ids(c: Column | str = "linkedEvents") -> Column:
    """Array of the non-empty string ``activityID`` values of a JSON array of objects.

    Text that is not a JSON array, and elements that are not objects with a
    string ``activityID``, contribute nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = whole_json(c)
    is_array = F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False))
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    ids = F.transform(
        elements,
        lambda e: F.when(
            F.coalesce(F.schema_of_variant(F.try_variant_get(e, "$.activityID", "variant")) == "STRING",
                       F.lit(False)),
            F.try_variant_get(e, "$.activityID", "string"),
        ),
    )
    kept = F.filter(ids, lambda i: i.isNotNull() & (i != ""))
    return F.when(is_array, kept).otherwise(F.array().cast("array<string>"))
