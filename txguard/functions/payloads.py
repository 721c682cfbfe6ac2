"""Encoding and parsing of message payloads, each a single UTF-8 JSON object.

Before parsing, every string is suffixed with a tag and every number is converted to a string
prefixed with the tag. This distinguishes ``7`` from ``"7"``, preserves a number's original digits,
and prevents senders from producing untagged field names. Payloads in the format our own publishers
write take a fast path that skips the JSON parser: they are matched by regex and split on quotes.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction message fields and their JSON types, in serialization order.
JSON_FIELD_TYPES = {
    "user_id": "string",
    "timestamp": "string",
    "merchant_category": "string",
    "amount": "number",
    "location": "string",
}

_TAG = "_"
_END_SENTINEL = "end_of_payload"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN|-?Infinity"
)
# Unterminated strings consume the remaining input and numeric keys stay unquoted, so both still fail to parse.
_TOKEN_PATTERN = rf'(?s)"({_STRING_BODY_PATTERN})"?|(?<![0-9])((?>{_NUMBER_PATTERN}))(?!{_WHITESPACE_PATTERN}:)'
_SIMPLE_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "number": f"(?>{_NUMBER_PATTERN})",
}
_SIMPLE_FIELD_PATTERNS = (
    f'"{name}": ?{_SIMPLE_VALUE_PATTERNS[field_type]}'
    for name, field_type in JSON_FIELD_TYPES.items()
)
# Matches exactly the declared fields, in order, with their declared types and no escape sequences.
_SIMPLE_PAYLOAD_PATTERN = rf"\A\{{{', ?'.join(_SIMPLE_FIELD_PATTERNS)}\}}\z"
_TAGGED_TOKEN_PATTERN = (
    rf'(?s)"{_TAG}({_NUMBER_PATTERN})"|("(?:[^"\\{_TAG}]++|\\.|{_TAG}(?!"))*+){_TAG}(")'
)


def encode(*columns: Column | str) -> Column:
    """Serialize columns as UTF-8 JSON, with timestamps in UTC at microsecond precision."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS).cast("binary")


def decode_utf8(payload_col: str) -> Column:
    """Decode the payload to a string, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(payload_col).cast("string"))


def parse_transaction_fields(payload_col: str) -> Column:
    """Parse the declared fields for ``get_typed_field``; null unless the payload is exactly one JSON object."""
    fields_ddl = ", ".join(f"{name}{_TAG} string" for name in JSON_FIELD_TYPES)

    def parse(text: Column) -> Column:
        fast_path = _evaluate_once(F.split(text, '"'), _extract_simple_fields)
        parsed = _parse_strict_object(
            text, f"struct<{fields_ddl}, {_END_SENTINEL} string>"
        )
        return F.when(text.rlike(_SIMPLE_PAYLOAD_PATTERN), fast_path).otherwise(parsed)

    return _evaluate_once(decode_utf8(payload_col), parse)


def get_typed_field(fields: Column, name: str) -> Column:
    """Return a field from ``parse_transaction_fields``, converted to its declared type."""
    convert = as_number if JSON_FIELD_TYPES[name] == "number" else as_text
    return convert(fields[name + _TAG])


def parse_json_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into an ordered array of (name, value).

    Returns null for any other input. Read values with ``as_text``, ``as_number`` and ``json_type``.
    """
    return F.transform(
        F.map_entries(_parse_strict_object(text, "map<string, string>")),
        lambda entry: F.struct(
            _untag(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def as_text(value: Column) -> Column:
    """Return the contents of a string value, or the minified JSON of any other value."""
    return (
        F.when(value.endswith(_TAG), _untag(value))
        .when(value.startswith(_TAG), F.substr(value, F.lit(2)))
        .otherwise(F.regexp_replace(value, _TAGGED_TOKEN_PATTERN, "$1$2$3"))
    )


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double. Quoted numbers and booleans return null."""
    is_number = value.startswith(_TAG) & ~value.endswith(_TAG)
    return F.when(is_number, F.substr(value, F.lit(2)).try_cast("double"))


def json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.endswith(_TAG), "string")
        .when(value.startswith(_TAG), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def infer_field_types(payload_col: str) -> Column:
    """Return an array of (member_name, json_type), or null. Duplicate names keep the last occurrence."""

    def deduplicate_fields(fields: Column) -> Column:
        names = fields["name"]
        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)

        def is_last_occurrence(field: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(names, index + 2, F.size(names)), field["name"]
            )

        return F.when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(
            fields
        )

    return F.transform(
        _evaluate_once(parse_json_fields(decode_utf8(payload_col)), deduplicate_fields),
        lambda field: F.struct(
            field["name"].alias("member_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )


def unwrap_json(text: Column) -> Column:
    """Strip a JSON array's brackets or decode a JSON string. Other text is returned unchanged."""
    array_pattern = rf"(?s)\A{_WHITESPACE_PATTERN}\[(.*)\]{_WHITESPACE_PATTERN}\z"
    is_string = text.rlike(
        rf'(?s)\A{_WHITESPACE_PATTERN}"{_STRING_BODY_PATTERN}"{_WHITESPACE_PATTERN}\z'
    )
    content = F.get(
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0
    )
    return F.when(is_string, content).otherwise(
        F.regexp_replace(text, array_pattern, "$1")
    )


def _untag(tagged: Column) -> Column:
    return F.left(tagged, F.length(tagged) - 1)


def _extract_simple_fields(parts: Column) -> Column:
    """Build a struct of tagged fields from the ``parts`` of a fast-path payload split on quotes."""
    fields, name_index, tag = [], 1, F.lit(_TAG)
    for name, field_type in JSON_FIELD_TYPES.items():
        if field_type == "string":
            tagged = F.concat(parts[name_index + 2], tag)
            name_index = name_index + 4
        else:
            number = F.btrim(parts[name_index + 1], F.lit(":, }"))
            tagged = F.concat(tag, number)
            name_index = name_index + 2
        fields.append(tagged.alias(name + _TAG))
    return F.struct(*fields, F.lit(None).cast("string").alias(_END_SENTINEL))


def _parse_strict_object(text: Column, object_type: str) -> Column:
    """Parse ``text`` as a single JSON object with no trailing content.

    ``from_json`` stops at the object's closing brace and ignores the rest. Wrapping the text in an
    array followed by a sentinel forces it to read everything: the sentinel is the second element
    only if the text was a single value. ``from_json`` also skips some malformed fields, which can
    only be detected through the corrupt record column, ``damage``.
    """
    tagged = F.regexp_replace(text, _TOKEN_PATTERN, f'"$1{_TAG}$2"')
    wrapped = F.concat(
        F.lit('{"values": ['), tagged, F.lit(f', {{"{_END_SENTINEL}": ""}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"values array<{object_type}>, damage string", _READ_OPTIONS
    )

    def extract_single_object(wrapper: Column) -> Column:
        values = wrapper["values"]
        is_single_value = (F.size(values) == 2) & F.get(values, 1)[
            _END_SENTINEL
        ].isNotNull()
        return F.when(is_single_value & wrapper["damage"].isNull(), F.get(values, 0))

    return _evaluate_once(parsed, extract_single_object)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
