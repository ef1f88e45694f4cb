"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "ka": "ka ki ku ta to na mi ru shi yo".split(),
    "öl": "öl sch ung ber ach pf eit ä ß wen".split(),
    "ща": "ща ко ли ст но вы ер да жи ум".split(),
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 345 !!",
    "\x00",
    "İ\u0301 ǅ\u00a0ẞ 🙂\u2028中文",
    "a" * 70_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
id key score host path rule verdict size target taken start ids fingerprint component_id n_tokens token n count coverage
item_id window lot party row turn draw content terms fold x y vector statistics _facts _wanted _leads _leaks
_row _rare _common _match _n_copies a.b
""".split()


def generate_text(language: str, n_words: int, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence,
) -> DataFrame:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
