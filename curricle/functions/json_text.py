"""Strict validation and canonicalization of JSON text.

Nearly every job uses these large expressions. The helpers take and return SQL strings, so each composed
expression is sent to the JVM in a single call.

Spark's parser reformats numbers and rounds some, so 5.0 would look like an integer and distinct long numbers could
compare equal. Numbers other than plain integers are therefore boxed as strings: 5.0 becomes ["curricle: number 5.0"].
"""

from dataclasses import dataclass

NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"

_END_SENTINEL = "curricle: end of document"
_NUMBER_MARKER = "curricle: number "
_MAX_PLAIN_INTEGER_DIGITS = 19
_BOXABLE_NUMBER_PREFILTER = (
    rf"[:,\[]\s*+-?(?:[0-9]++[.eE]|[0-9]{{{_MAX_PLAIN_INTEGER_DIGITS + 1}}})"
)
_NEXT_BOXABLE_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]{{1,{_MAX_PLAIN_INTEGER_DIGITS}}}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)"
)


@dataclass(frozen=True)
class JsonShape:
    """Expected document structure: an object or, if `array_at` is set, an array of only objects at that path."""

    array_at: str | None = None

    def fits(self, parsed: str) -> str:
        """Return SQL that checks whether a document parsed by `parse_with_sentinel` has this shape."""
        if self.array_at is None:
            return f"try_variant_get({parsed}, '$[0]', 'struct<>') IS NOT NULL"
        # Non-object elements are cast to null, and nulls sort first.
        objects = f"try_variant_get({parsed}, '$[0]{self.array_at}', 'array<struct<>>')"
        return f"get(sort_array({objects}), 0) IS NOT NULL OR array_size({objects}) = 0"

    def unframed(self, parsed: str) -> str:
        """Unwrap the document with top-level objects as maps, whose keys serialize much faster than a variant's."""
        root_type = (
            "array<map<string, variant>>"
            if self.array_at == ""
            else "map<string, variant>"
        )
        return f"try_variant_get({parsed}, '$[0]', '{root_type}')"


JSON_OBJECT = JsonShape()
ARRAY_OF_OBJECTS = JsonShape("")


def object_with_array(key: str) -> JsonShape:
    """Return the shape of an object that has an array of objects under `key`."""
    return JsonShape(f".{key}")


def parse_with_sentinel(text: str) -> str:
    """Return SQL that parses the text wrapped in a `[document, sentinel]` array; null if parsing fails.

    Spark's parser rejects duplicate keys but stops reading after the first value. The sentinel makes trailing
    content detectable.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def box_numbers(text: str) -> str:
    """Return SQL that boxes numbers with a fraction, an exponent or too many digits. JSON validity is unaffected."""
    boxed = f"""regexp_replace({text}, r'{_NEXT_BOXABLE_NUMBER_PATTERN}', '$1["{_NUMBER_MARKER}$2"]')"""
    return f"if({text} RLIKE r'{_BOXABLE_NUMBER_PREFILTER}', {boxed}, {text})"


def unbox_numbers(text: str) -> str:
    """Return SQL that restores boxed numbers in JSON text to their original literals."""
    unboxed = rf"""regexp_replace(json, r'\["{_NUMBER_MARKER}([^"]*)"\]', '$1')"""
    return _let(
        "json", text, f"if(contains(json, '{_NUMBER_MARKER}'), {unboxed}, json)"
    )


def json_validation_error(text: str, parsed: str, shape: JsonShape) -> str:
    """Return SQL for the error code if `parsed` is not RFC 8259 JSON of this shape; null if valid or `text` is null."""
    return f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN NOT try_variant_get({parsed}, '$[1]', 'string') <=> '{_END_SENTINEL}' THEN '{NOT_JSON}'
        WHEN {shape.fits(parsed)} THEN NULL
        ELSE '{WRONG_SHAPE}'
    END"""


def canonical_json(serialized: str) -> str:
    """Canonicalize Spark-serialized JSON with boxed numbers, so strings match exactly when their JSON values do.

    Spark already sorts keys and normalizes whitespace and escapes.
    """
    number = _canonical_number("""substring_index(part, '"', 1)""")
    unboxed = f"""if(place = 0, part, concat({number}, substring(part, instr(part, '"') + 2)))"""
    normalized = rf"""array_join(transform(split(json, r'\["{_NUMBER_MARKER}'), (part, place) -> {unboxed}), '')"""
    return _let(
        "json",
        serialized,
        f"if(contains(json, '{_NUMBER_MARKER}'), {normalized}, json)",
    )


def json_type(variant: str) -> str:
    """Return SQL for the JSON type of a variant: object, array, string, number, boolean or null."""
    return f"""coalesce(
        map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')
            [substring_index(schema_of_variant({variant}), '<', 1)],
        'number'
    )"""


def _canonical_number(number: str) -> str:
    """Return SQL that formats short integers in full and other numbers as sign, significant digits and exponent."""
    sign, int_part, fraction, exponent = (
        rf"regexp_extract({number}, r'(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)', {group})"
        for group in (1, 2, 3, 4)
    )
    exponent_value = f"try_cast(if({exponent} = '', '0', {exponent}) AS decimal(36, 0))"
    parts = f"""named_struct(
        'sign', {sign},
        'digits', trim(BOTH '0' FROM {int_part} || {fraction}),
        'power', {exponent_value} + (length({int_part}) - length(trim(TRAILING '0' FROM {int_part} || {fraction})))
    )"""
    formatted = f"""CASE
        WHEN n.digits = '' THEN '0'
        WHEN n.power BETWEEN 0 AND {_MAX_PLAIN_INTEGER_DIGITS} - length(n.digits)
            THEN n.sign || n.digits || repeat('0', int(n.power))
        ELSE coalesce(n.sign || n.digits || 'e' || string(n.power), {number})
    END"""
    return _let("n", parts, formatted)


def _let(name: str, value: str, expression: str) -> str:
    """Return SQL that binds `name` to `value` within `expression`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"
