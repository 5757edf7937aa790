"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.frames import create_small_dataframe

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id document component kept size count line place places version site block failures n_words n_removed taken "
    "ring arc draw start token_ids secrets score n_bytes _salt _source _first col"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  they're\twe've\n\nI'll 'd ''s \x0b\x0c\r x\x1cy  ",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字かな 😀👍🏽 e\u0301a\u0323\u0301 ½ ٣\u00a0\u2003x\u3000",
    "a<|endoftext|>b !<|endoftext|>\u0338  <|startoftext|> <|endof",
    "3.14, 1,000. a.b,c... \x00 end.",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        _number_to_word(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], edit_id: object) -> str:
    """Replace the words at the given positions with tokens built from `edit_id` and the position."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{edit_id}at{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting or dotted names."""
    docs_df = create_small_dataframe(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def make_edge_case_rows(long_text: str) -> list[tuple]:
    """Return rows for the edge-case texts and `long_text`, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, "one"),
        (3, "other text"),
        (None, "no id"),
    ]


def _number_to_word(number: int) -> str:
    return "".join(
        "bdfgklmnrs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in f"{number:02d}"
    )
