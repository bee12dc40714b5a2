"""JSON message codecs as column expressions.

Messages are UTF-8 JSON: objects with named fields (digests) or positional arrays of
mixed types (archive rows). Encoding keeps NULL as ``null``; decoding never fails on a
bad message but flags it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_object(*cols: str | Column) -> Column:
    """UTF-8 JSON object of the given columns, in order, with NULL written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def encode_array(*cols: str | Column) -> Column:
    """UTF-8 JSON array of mixed-typed values: strings stay strings, numbers numbers.

    Each element is cast to VARIANT, which keeps its own type inside one array.
    """
    elems = [(F.col(c) if isinstance(c, str) else c).cast("variant") for c in cols]
    return F.to_json(F.array(*elems)).cast("binary")


def utf8_text(value: Column) -> Column:
    """The bytes as text, or NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parsed_json(text: Column) -> Column:
    """The text parsed once into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def json_shape(text: Column, parsed: Column | None = None) -> Column:
    """'array', 'object' or 'corrupt' for a JSON text (NULL and bare scalars are corrupt).

    Valid JSON is an array or an object exactly when its first non-blank character is
    '[' or '{', so the shape needs one parse (``parsed`` when already computed).
    """
    parsed = parsed_json(text) if parsed is None else parsed
    return (
        F.when(parsed.isNull(), F.lit("corrupt"))
        .when(text.rlike(r"^[ \t\n\r]*\["), F.lit("array"))
        .when(text.rlike(r"^[ \t\n\r]*\{"), F.lit("object"))
        .otherwise(F.lit("corrupt"))
    )


def variant_text(parsed: Column, path: str) -> Column:
    """The value at ``path`` as text: strings unquoted, numbers and nested values as JSON."""
    return F.try_variant_get(parsed, path, "string")
