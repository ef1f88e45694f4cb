"""Text templates with typed placeholders for numbers, names and units, using only built-in SQL functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

# Placeholder ids used in templates. Any other template element is a word hash.
NUMBER, NAME, UNIT = 1, 2, 3

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and a few others. Plurals ending in "s" also match.
UNIT_WORDS = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year cent dollar euro rupee degree volt watt joule calorie
""".split()

# Irregular forms, abbreviations and symbols of units.
UNIT_FORMS = """
inch inches foot feet percent yen mm cm km ft yd mg kg oz lb lbs ml mph kph usd eur $ € £ ¥ % °
""".split()

# Words that commonly start English sentences and questions. They are capitalised but not treated as names.
SENTENCE_STARTERS = """
After All An And Are As At Before But By Calculate Can Compute Determine Did Do Does Each Every Find For From Given He
Her His How If In Is It Its Let Of On She So Solve Some Suppose That The Their Then There These They This To Was We
Were What When Where Which While Who Why With You
""".split()

_LETTER = r"[\p{L}\p{M}]"
_NUMERAL = r"[0-9]++(?:[.,/][0-9]++){0,8}"
_SIGN = r"[$€£¥%°]"
_NAME_START = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_STARTERS)})(?!{_LETTER}))"
_TOKEN = "|".join(
    [
        rf"[a-z]++{_LETTER}*+",
        _NUMERAL,
        rf"{_NAME_START}{_LETTER}++(?: {_NAME_START}{_LETTER}++){{0,3}}",
        rf"{_LETTER}++",
        _SIGN,
    ]
)

# In scripts written without spaces between words, each letter is treated as a word.
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
)
_WORD = rf"[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]++|{_LETTER}\p{{M}}*+|{_NUMERAL}|{_SIGN}"


def is_placeholder(element: str) -> str:
    """Return a SQL predicate that checks whether a template element is a placeholder."""
    return f"({element} IN ({NUMBER}, {NAME}, {UNIT}))"


def tokenise_literals(df: DataFrame) -> DataFrame:
    """Like ``canonicalise``, without placeholders. Names are split into words and unspaced scripts into letters."""
    words = regexp_extract_all("text", lit(_WORD), 0)
    hashed_df = df.withColumn(
        "fillers", transform(words, lambda word: xxhash64(lower(word)))
    )
    return hashed_df.withColumn("template", col("fillers")).drop("text")


def canonicalise(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with two array columns, each with one element per token.

    ``fillers`` holds the hash of each lowercased token. ``template`` holds the same hashes, with a
    placeholder for each number, unit or name. A name is up to four capitalised words on one line,
    regardless of position, so a passage's template is independent of its context. Punctuation is ignored.
    """

    def build_in_predicate(words: Sequence[str]) -> str:
        return "filler IN (" + ", ".join(f"xxhash64('{word}')" for word in words) + ")"

    element_sql = f"""CASE
        WHEN token >= '0' AND token < ':' OR {build_in_predicate(NUMBER_WORDS)} THEN {NUMBER}
        WHEN {build_in_predicate([*UNIT_WORDS, *(word + "s" for word in UNIT_WORDS), *UNIT_FORMS])} THEN {UNIT}
        WHEN token >= 'a' AND token < '{{' THEN filler
        WHEN token RLIKE r'^{_NAME_START}' THEN {NAME}
        ELSE filler END"""
    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .withColumn(
            "fillers", expr("transform(tokens, token -> xxhash64(lower(token)))")
        )
        .withColumn(
            "template",
            expr(f"zip_with(tokens, fillers, (token, filler) -> {element_sql})"),
        )
        .drop("text", "tokens")
    )
