"""Landed JSON and XML payloads as rows.

Feed responses are stored as text, one response per row.  A list node may be an array, a single
object or absent; ``records`` normalises all three into an array of structs so that ``explode`` emits
one row per record.  String fields of the element schema receive the raw JSON text of nested nodes,
which lets a second ``records`` call descend one level further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def string_struct(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def records(node: Column, element: StructType) -> Column:
    """A JSON node that is an array, one object, or missing/blank, as an array of ``element`` structs."""
    head = F.substring(F.ltrim(node), 1, 1)
    empty = F.from_json(F.lit("[]"), ArrayType(element))
    return (F.when(head == "[", F.coalesce(F.from_json(node, ArrayType(element)), empty))
            .when(head == "{", F.array(F.from_json(node, element)))
            .otherwise(empty))


def is_json_object(payload: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(payload).isNotNull()


def xml_elements(payload: Column, tag: str) -> Column:
    """Inner text of every ``<tag>...</tag>`` element, as an array of strings."""
    return F.regexp_extract_all(payload, F.lit(rf"(?s)<{tag}>(.*?)</{tag}>"), 1)


def xml_field(element: Column, tag: str) -> Column:
    """Text of the first ``<tag>`` child of an element; NULL when absent, '' when empty."""
    pattern = rf"(?s)<{tag}>(.*?)</{tag}>"
    return F.when(element.rlike(pattern), F.regexp_extract(element, pattern, 1)) \
        .when(element.rlike(rf"<{tag}\s*/>"), F.lit(""))
