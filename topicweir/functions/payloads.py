"""Parse JSON payloads with an unknown schema.

Members are extracted only if the payload is exactly one well-formed UTF-8 JSON object, nested to
any depth. For duplicate keys, the last value is kept. Lone surrogates cannot be encoded as UTF-8,
so they remain escaped.

Spark's built-in JSON functions are unsuitable: they ignore content after the first value, limit
nesting depth, and either reject duplicate keys or return ``1`` and ``"1"`` as the same string.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    from_json,
    is_valid_utf8,
    lit,
    ltrim,
    when,
)

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

TYPED_FIELDS_SCHEMA = (
    "map<string, "
    "struct<string: string, number: double, integer: bigint, boolean: boolean, json: string>>"
)

# Matches a string literal (possibly unterminated) or a bracket. Group 1 captures the bracket.
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[\]{}])')

# Matches well-formed JSON through the next bracket, capturing the last string and the bracket.
_TO_BRACKET = re.compile(
    r'[^"\[\]{}]*+(?:("[^"\\]*+(?:\\.[^"\\]*+)*+")[^"\[\]{}]*+)*([\[\]{}])'
)


def may_be_json_object(col_name: str) -> Column:
    """Check for valid UTF-8 that starts with a brace. Other payloads can skip parsing."""
    text = F.col(col_name).cast("string")
    return is_valid_utf8(text) & ltrim(text, lit(" \t\r\n")).startswith("{")


def json_shape(col_name: str) -> Column:
    """Serialize a payload's top-level field names and types to a string for use as a group key."""
    return arrow_udf(_extract_shapes, "string")(
        when(may_be_json_object(col_name), F.col(col_name))
    )


def parse_shape(shape: Column | str) -> Column:
    """Parse a :func:`json_shape` string into an array of ``(field_name, json_type)``."""
    # With the default limit, a field name over 20 million characters would parse as null.
    parsed = from_json(shape, "array<array<string>>", {"maxStringLen": str(2**31 - 1)})
    return arrays_zip(parsed[0].alias("field_name"), parsed[1].alias("json_type"))


def json_members(col_name: str) -> Column:
    """Extract the ``shape`` and typed ``fields`` of a payload's non-null top-level members.

    Both are null if the payload is not an object. Use :func:`parse_shape` to read the shape.
    Scalar values are stored in ``string``, ``number`` or ``boolean``, and integers that fit a
    bigint also in ``integer``. ``json`` holds the raw text of a number, array or object.
    """
    schema = f"struct<shape: string, fields: {TYPED_FIELDS_SCHEMA}>"
    return arrow_udf(_extract_members, schema)(
        when(may_be_json_object(col_name), F.col(col_name))
    )


def _extract_shapes(payloads: pa.Array) -> pa.Array:
    parse = _make_object_parser()
    shapes = {}
    shape_ids = []
    for raw in payloads.to_pylist():
        members = parse(raw) or {}
        shape = (tuple(members), tuple(map(type, members.values())))
        shape_ids.append(shapes.setdefault(shape, len(shapes)))
    schemas = (
        {_escape_surrogates(name): _JSON_TYPES[py_type] for name, py_type in zip(*x)}
        for x in shapes
    )
    shape_json = [
        json.dumps([list(schema), list(schema.values())]) for schema in schemas
    ]
    return pa.array(shape_json, pa.string()).take(pa.array(shape_ids, pa.int32()))


def _extract_members(payloads: pa.Array) -> pa.Array:
    """Extract each payload's values, resolving field names and types once per distinct shape."""
    parse, shapes, shape_ids, row_offsets, values = (
        _make_object_parser(),
        {},
        [],
        [],
        [],
    )
    for raw in payloads.to_pylist():
        members = parse(raw)
        row_offsets.append(len(values))
        if members is None:
            shape_ids.append(None)
            continue
        py_types = tuple(map(type, members.values()))
        shape_ids.append(shapes.setdefault((tuple(members), py_types), len(shapes)))
        if list in py_types or dict in py_types:
            members.update(_extract_nested_json(raw.decode(), members))
        values.extend(members.values())

    shape_ids = pa.array(shape_ids, pa.int32())
    shape_json, names, types, positions = (
        col.take(shape_ids) for col in _build_shape_layouts(shapes)
    )
    row_indices = pc.list_parent_indices(positions).to_numpy()
    value_indices = (
        np.array(row_offsets, np.int64)[row_indices] + positions.flatten().to_numpy()
    )
    typed_values = _build_typed_values(
        np.array(values, object)[value_indices], types.flatten()
    )
    fields = pa.MapArray.from_arrays(names.offsets, names.flatten(), typed_values)
    null_mask = shape_ids.is_null().to_numpy(zero_copy_only=False)
    fields = fields.take(pa.array(np.arange(len(shape_ids)), mask=null_mask))
    return pa.StructArray.from_arrays([shape_json, fields], ["shape", "fields"])


def _build_shape_layouts(shapes: Iterable[tuple[tuple, tuple]]) -> list[pa.Array]:
    """Return each shape's JSON string, field names, types and positions, excluding null fields."""
    shape_json = []
    names = []
    types = []
    positions = []
    for raw_names, py_types in shapes:
        last_pos = {_escape_surrogates(name): pos for pos, name in enumerate(raw_names)}
        non_null = {
            name: pos
            for name, pos in last_pos.items()
            if py_types[pos] is not type(None)
        }
        names.append(list(non_null))
        positions.append(list(non_null.values()))
        types.append([_JSON_TYPES[py_types[pos]] for pos in non_null.values()])
        shape_json.append(json.dumps([names[-1], types[-1]]))
    string_list_type = pa.list_(pa.string())
    arrow_types = pa.string(), string_list_type, string_list_type, pa.list_(pa.int64())
    return list(map(pa.array, (shape_json, names, types, positions), arrow_types))


def _build_typed_values(values: np.ndarray, types: pa.Array) -> pa.Array:
    def build_column(
        convert: Callable, arrow_type: pa.DataType, *json_types: str
    ) -> pa.Array:
        type_mask = pc.is_in(types, pa.array(json_types)).to_numpy(zero_copy_only=False)
        converted = pa.array(list(map(convert, values[type_mask])), arrow_type)
        return converted.take(pa.array(np.cumsum(type_mask) - 1, mask=~type_mask))

    columns = {
        "string": build_column(_escape_surrogates, pa.string(), "string"),
        "number": build_column(float, pa.float64(), "number"),
        "integer": build_column(_parse_int64, pa.int64(), "number"),
        "boolean": build_column(bool, pa.bool_(), "boolean"),
        "json": build_column(bytes.decode, pa.string(), "number", "array", "object"),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _parse_int64(number: bytes) -> int | None:
    if len(number) > 20 or not number.lstrip(b"-").isdigit():
        return None
    value = int(number)
    return value if -(1 << 63) <= value < 1 << 63 else None


def _make_object_parser() -> Callable[[bytes | None], dict | None]:
    # Keep numbers as raw bytes to support any size. int() rejects NaN and Infinity.
    to_bytes = str.encode
    decode = json.JSONDecoder(
        parse_int=to_bytes, parse_float=to_bytes, parse_constant=int
    ).decode

    def parse(raw: bytes | None) -> dict | None:
        if raw is None:
            return None
        try:
            try:
                return decode(raw.decode())
            except RecursionError:
                return decode(_collapse_nested_json(raw.decode(), decode))
        except ValueError:
            return None

    return parse


def _collapse_nested_json(text: str, validate: Callable[[str], object]) -> str:
    """Replace nested arrays and objects with empty ones, validating each, innermost first."""
    stack, pos = [[]], 0
    for token in _TOKEN.finditer(text):
        if token[1] in ("[", "{"):
            stack[-1].append(text[pos : token.start()])
            stack.append([])
            pos = token.start()
        elif token[1] in ("]", "}") and len(stack) > 1:
            container = "".join([*stack.pop(), text[pos : token.end()]])
            pos = token.end()
            validate(container)
            stack[-1].append(
                container if len(stack) == 1 else container[0] + container[-1]
            )
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join([*stack[0], text[pos:]])


def _extract_nested_json(text: str, members: dict) -> dict[str, bytes]:
    """Return the raw JSON of each array or object in ``members``. ``text`` must be well-formed."""
    nested_json, depth = {}, 0
    token = _TO_BRACKET.match(text, text.index("{") + 1)
    while (is_opening := token[2] in "[{") or depth:
        if not depth:
            quoted_name, start = token[1], token.start(2)
        depth += 1 if is_opening else -1
        if not depth:
            name = json.loads(quoted_name) if "\\" in quoted_name else quoted_name[1:-1]
            if isinstance(members[name], (list, dict)):
                nested_json[name] = text[start : token.end()].encode()
        token = _TO_BRACKET.match(text, token.end())
    return nested_json


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()
