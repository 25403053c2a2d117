"""SQL expressions for decoding the JSON bodies of exchange responses.

Spark's parser re-serialises non-string values, so 1.50 would be returned as 1.5. To preserve the
original text, these fields are quoted before parsing. A regular expression cannot find the end of
a nested value, so the nesting depth of every bracket in the body is computed instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from panelhouse.functions.sql import literal, quoted

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?[0-9][-+.eE0-9]*+"
_FIRST_KEY_ARRAY_PATTERN = rf"\A\s*\{{\s*{_STRING_PATTERN}\s*:\s*\["
# Matches records with only strings, nulls and booleans, which the parser leaves unchanged.
_FLAT_RECORDS_PATTERN = rf"{_FIRST_KEY_ARRAY_PATTERN}(?:[\s,]++|\{{(?:{_STRING_PATTERN}|[\s,:a-z]++)*+\}})*+\]"
_NEXT_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^-"0-9]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Record fields are nested inside the root object, the array and the record itself.
_RECORD_DEPTH = 3


def decode_records(body: str, fields: Sequence[str] | None = None) -> str:
    """Parse the array of objects under a JSON object's first key; return null for any other body.

    Records are structs of the given string ``fields``, or maps of all fields if ``fields`` is None.
    Strings are unescaped. Numbers, arrays and objects at any depth keep their original text, except
    for whitespace between tokens.

    Spark stops parsing after the first value. To detect trailing content, the body is wrapped in an
    array and followed by a sentinel object keyed by the body's hash. The parser only reaches the
    sentinel if there is no trailing content.
    """
    record_type = "map<string, string>"
    if fields is not None:
        record_type = (
            f"struct<{', '.join(f'{quoted(name)}: string' for name in fields)}>"
        )
    sentinel_key = f"string(xxhash64({body}))"
    body_with_sentinel = (
        f"""concat('[', {body}, ', {{"', {sentinel_key}, '": null}}]')"""
    )
    stringified_map = f"from_json({_stringify_fields(body)}, 'map<string, string>')"
    root_map = f"""IF(map_contains_key(get(objects, 1), {sentinel_key}), CASE
        WHEN {body} RLIKE {literal(_FLAT_RECORDS_PATTERN)} THEN objects[0]
        WHEN {body} RLIKE {literal(_FIRST_KEY_ARRAY_PATTERN)} THEN {stringified_map} END, NULL)"""
    records = _bind_once(
        "objects",
        f"from_json({body_with_sentinel}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})",
        f"from_json(get(map_values({root_map}), 0), {literal(f'array<{record_type}>')}, {_STRICT_JSON_OPTIONS})",
    )
    return _bind_once(
        "found", records, "IF(forall(found, item -> item IS NOT NULL), found, NULL)"
    )


def record_fields(record: str) -> str:
    """Return a map record's (key, value) entries, keeping the last entry for duplicate keys."""
    keys = f"map_keys({record})"
    has_later_duplicate = (
        f"array_contains(slice({keys}, i + 2, size({record})), entry.key)"
    )
    return f"""IF(size(array_distinct({keys})) = size({record}), map_entries({record}),
                  filter(map_entries({record}), (entry, i) -> NOT {has_later_duplicate}))"""


def split_at_brackets(body: str) -> str:
    """Split valid JSON into an array of segments, each ending at a bracket outside a string.

    Each segment holds its index (``place``), its ``text``, whether it ends in an opening bracket
    (``opens``) and the nesting ``depth`` before that bracket. No running sum is needed: the index
    and the number of earlier brackets of the same kind (opening or closing) determine the depth.
    """
    segments = f"""transform(regexp_extract_all({body}, {literal(_NEXT_BRACKET_PATTERN)}, 0),
        (text, place) -> named_struct('place', place, 'text', text,
                                      'opens', endswith(text, '[') OR endswith(text, '{{')))"""
    segments_by_kind = (
        f"""transform(filter(steps, step -> {predicate}), (step, earlier) -> named_struct(
                'place', step.place, 'text', step.text, 'opens', step.opens, 'depth', {depth}))"""
        for predicate, depth in [
            ("step.opens", "2 * earlier - step.place"),
            ("NOT step.opens", "step.place - 2 * earlier"),
        ]
    )
    return _bind_once(
        "steps", segments, f"sort_array(concat({', '.join(segments_by_kind)}))"
    )


def _stringify_fields(body: str) -> str:
    """Quote every number, array and object at record depth in valid JSON as a string."""
    record_text = _regexp_replace("step.text", _NEXT_NUMBER_PATTERN, '$1"$2"')
    record_text = _regexp_replace(record_text, r"[\[{]\z", '"$0')
    nested_text = _regexp_replace(
        _regexp_replace("step.text", rf"({_STRING_PATTERN})|\s++", "$1"),
        r'["\\]',
        r"\\$0",
    )
    closes_field = f"step.depth = {_RECORD_DEPTH + 1} AND NOT step.opens"
    return f"""array_join(transform({split_at_brackets(body)}, step -> CASE
        WHEN step.depth < {_RECORD_DEPTH} THEN step.text
        WHEN step.depth = {_RECORD_DEPTH} THEN {record_text}
        ELSE concat({nested_text}, IF({closes_field}, '"', '')) END), '')"""


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _bind_once(name: str, value: str, expression: str) -> str:
    """Bind ``value`` to ``name`` within ``expression``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"
