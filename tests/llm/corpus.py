"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourmill.operators.reshape import create_local_dataframe

_SYLLABLES = "ka lo mi ren tu sha vel or in da pe zu né ßa".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key range block chunk place origin size shard spans passages n_words n_lines "
    "host rule features score length rank kept perplexity odd.name"
).split()


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_lines(seed: object, n_lines: int, n_words: int = 6) -> list[str]:
    return [generate_text((seed, line_no), n_words) for line_no in range(n_lines)]


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with random tokens."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates, and an id with two texts."""
    texts = [None, None, "", " \t\n\r", "\n\n\n", "one", "w" * 70_000]
    texts += ["a\x00b \U0001d11e é\u00a0x", generate_text("long", 40_000), "la " * 3000]
    duplicate_row = (first_id + 50, generate_text("repeated", 70))
    shared_id = first_id + 51
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("first", 60)),
        (shared_id, generate_text("second", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-5, generate_text("negative", 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of id, text and optional language, plus columns with conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, lang string"
    )
    return docs_df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def lowercase_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(word_pattern, (text or "").translate(_LOWER))


def ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
