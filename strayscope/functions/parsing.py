"""Strict conversion of CSV and JSON text to numbers."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    shiftright,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from strayscope.functions.expressions import quote

CSV_COLUMNS = ("x_text", "y_text")

# The first two fields of a line. As in RFC 4180 a field may be enclosed in quotes, within which a quote is doubled.
_FIELD = r'((?:"[^"]*+")++(?=,|\z)|[^,]*+)'
_TWO_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})?"

# An ASCII decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_decimal(column: str) -> str:
    """The decimal number that a text spells, or null. One too large for a double is infinite.

    A plain cast is too lenient: it also takes ``NaN``, ``Infinity``, ``5d`` and hexadecimal floats.
    """
    return f"IF({quote(column)} RLIKE r'{DECIMAL_NUMBER}', try_cast({quote(column)} AS double), NULL)"


def is_blank(column: str) -> str:
    """True for a line that is null, empty or only spaces and tabs."""
    return f"coalesce({quote(column)}, '') RLIKE r'\\A[ \\t]*+\\z'"


def parse_csv_fields(column: str) -> Column:
    """The first two fields of a line, without enclosing quotes. An absent or empty field is null.

    The rest of the line is never looked at, so it may be of any length.
    """

    def field(number: int) -> Column:
        raw = regexp_extract(quote(column), _TWO_FIELDS, number)
        enclosed = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
        return when(raw.like('"%"'), nullif(enclosed, lit(""))).when(raw != "", raw)

    return struct(
        *[field(number).alias(name) for number, name in enumerate(CSV_COLUMNS, start=1)]
    )


def parse_json_number(column: str, key: str) -> Column:
    """The number under a top-level key of a JSON object, or null for any other text.

    On its own the parser would stop at the closing brace and overlook whatever follows. So the text
    is parsed as the first of two members of an array. The second holds a hash of the text, which a
    text that closes the array early cannot supply.
    """
    text = col(quote(column))
    seal = shiftright(xxhash64(text), 12)
    wrapped = concat(
        lit("["), text, lit(f",{{{json.dumps(key)}:"), seal.cast("string"), lit("}]")
    )
    members = from_json(wrapped, f"array<struct<{quote(key)}: double>>", _STRICT_JSON)
    return when(
        (size(members) == 2) & (get(members, 1)[key] == seal), get(members, 0)[key]
    )
