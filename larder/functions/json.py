"""JSON as column expressions.

Documents are staged as canonical JSON text (keys sorted at every depth, nulls
kept, non-ASCII unescaped, timestamps cut to the second) and read back with a
narrow ``from_json`` schema. Payloads of unknown shape (outbox events, API
responses) are parsed into Spark's VARIANT type, whose value kinds tell a JSON
number from a numeric string, which ``from_json`` cannot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for writing documents: nulls stay in the output, and wall-clock
# timestamps are written to the second.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _sorted_value(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name.encode("utf-8"))
        inner = F.struct(*[_sorted_value(col.getField(f.name), f.dataType).alias(f.name)
                           for f in fields])
        return F.when(col.isNull(), F.lit(None)).otherwise(inner)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
        return F.transform(col, lambda x: _sorted_value(x, dtype.elementType))
    return col


def canonical_json(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """The row (or the named columns) as one JSON object with sorted keys."""
    names = columns or [f.name for f in schema.fields]
    fields = sorted((schema[n] for n in names), key=lambda f: f.name.encode("utf-8"))
    struct = F.struct(*[_sorted_value(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    return F.to_json(struct, JSON_WRITE_OPTIONS)


def canonical_variant_json(v: Column) -> Column:
    """A parsed JSON value written back as text; object keys come out sorted."""
    return F.to_json(v)


# Closes the list that a text is parsed in; see ``_parsed_alone``.
_END = "end of text"


def _parsed_alone(text: Column, give: Callable[[Column, Column], Column]) -> Column:
    """What ``give`` makes of the text parsed as an element of a list, and of whether it is exactly one JSON value.

    The parser stops after the first complete value, so a text is parsed in a list
    that a marker closes: the marker comes second only after exactly one value. The
    list is bound to a lambda variable, as each mention of the expression would parse anew.
    """
    def judge(parsed: Column) -> Column:
        alone = ((F.try_variant_get(parsed, "$[1]", "string") == _END)
                 & F.try_variant_get(parsed, "$[2]", "string").isNull())
        return give(parsed, F.coalesce(alone, F.lit(False)))

    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.transform(F.array(whole), judge)[0]


def parse_json_text(text: Column) -> Column:
    """VARIANT of ``text`` when the whole text is one JSON value, else null."""
    return _parsed_alone(text, lambda parsed, alone: F.when(alone, F.try_variant_get(parsed, "$[0]", "variant")))


def is_json_text(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value (``null`` included)."""
    return _parsed_alone(text, lambda parsed, alone: alone)


def once(value: Column) -> Column:
    """``value`` as a generated column, computed once per row.

    A filter on a plain column moves below it and repeats its expression at every use, which
    costs a dozen parses per row where the expression parses a text. Filters stay above a generator.
    """
    return F.explode(F.array(value))


def field(v: Column, path: str) -> Column:
    """The sub-value at a JSON path, as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
                      F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_KINDS), F.lit(False))


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null.

    A typed extraction is used rather than ``kind``, which would describe the
    whole (possibly large) nested value just to read its outer kind."""
    return F.try_variant_get(v, "$", "array<variant>")


def string_field(v: Column, path: str) -> Column:
    """A string member, or null when absent, null or of another kind."""
    sub = field(v, path)
    return F.when(is_string(sub), F.try_variant_get(sub, "$", "string"))


def number_field(v: Column, path: str, dtype: str) -> Column:
    """A numeric member cast to ``dtype``, or null when absent or not a JSON number."""
    sub = field(v, path)
    return F.when(is_number(sub), F.try_variant_get(sub, "$", dtype))


def array_field(v: Column, path: str) -> Column:
    """An array member as ``array<variant>``, or null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def page_records(body: Column) -> Column:
    """Records of an API response: the body if it is an array, else the array
    under ``data``, else that under ``result``; a body with none of them yields no
    records (an empty array)."""
    return F.coalesce(as_array(body), array_field(body, "$.data"), array_field(body, "$.result"),
                      F.array().cast("array<variant>"))
