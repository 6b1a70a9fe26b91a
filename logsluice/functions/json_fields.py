"""JSON document bodies as columns.

Bodies are opaque JSON text whose fields differ per document. A body counts as
a document only when it parses as one JSON object. Field values are given as
text: strings as they are, numbers in their JSON spelling, nested values as
JSON text, JSON null as null. Of a repeated field name, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_MAP = "map<string,string>"
#: JSON as its standard has it: Spark's reader would also take single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: A number outside of any string, after all the text since the number before it.
NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
STRING = r'"((?:[^"\\]|\\.)*+)"'
#: A noncharacter that marks numbers while they pass through the parser as strings.
MARK = "\ufdd0"


def _last_values(parsed: Column) -> Column:
    """A parsed map in which every name is left once, with its last value."""
    names = F.map_keys(parsed)
    last = F.filter(
        F.map_entries(parsed), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), parsed).otherwise(F.map_from_entries(last))


def body_fields(body: Column) -> Column:
    """The body as a field-name-to-text map; null when it is not JSON."""
    # The parser respells numbers such as 1.10 and 1e5, but leaves strings alone.
    quoted = F.regexp_replace(body, NUMBER, f'$1"{MARK}$2{MARK}"')
    fields = _last_values(F.from_json(quoted, BODY_MAP, STRICT))
    return F.transform_values(fields, lambda _, value: F.regexp_replace(value, f'"?{MARK}"?', ""))


def body_types(body: Column) -> Column:
    """The JSON type name of every field of the body; null when it is not JSON."""
    # An s before every string, names included, tells "1" from 1 and "{}" from {}.
    fields = _last_values(F.from_json(F.regexp_replace(body, STRING, '"s$1"'), BODY_MAP, STRICT))

    def type_name(_: Column, value: Column) -> Column:
        return (
            F.when(value.isNull(), F.lit("null"))
            .when(value.startswith("s"), F.lit("string"))
            .when(value.startswith("{"), F.lit("object"))
            .when(value.startswith("["), F.lit("array"))
            .when(value.isin("true", "false"), F.lit("boolean"))
            .otherwise(F.lit("number"))
        )

    return F.transform_keys(F.transform_values(fields, type_name), lambda name, _: F.substr(name, F.lit(2)))


def body_variant(body: Column, fields: Column) -> Column:
    """The body with its value types; one that repeats a name is given as its text ``fields``."""
    return F.coalesce(F.try_parse_json(body), F.to_variant_object(fields))


def is_json_object(body: Column) -> Column:
    """True when the body is non-null and parses as one JSON object."""
    # Text that ends the object early, or follows it, moves the hash from its place behind the first element.
    end = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(","), end, F.lit("]")), "array<string>", STRICT)
    one = (F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == end)
    return F.coalesce(body.rlike(r"^\s*\{") & one, F.lit(False))


def field_as_text(fields: Column, name: str) -> Column:
    """One field of a body map as text, null when absent."""
    return F.try_element_at(fields, F.lit(name))
