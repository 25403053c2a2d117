"""Build small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

_SYLLABLES = "ba ko mi ru sé ta lo ne vi zu fa gü".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "  Two  WORDS\n\n",
    "It's  1,234.50 – isn't it?\n\n  We'll\tsee  　x\x1f y\x85z \x00",
    "ÅNGSTRÖM İstanbul ΣΟΦΟΣ é ́ 한국어 文本没有空格 👩‍👩‍👧 \U000323b0a",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "x" * 3000,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic random text, split into sentences and lines."""
    rng, words = random.Random(str(seed)), []
    for position, word in enumerate(rng.choices(WORDS, k=n_words), 1):
        ends_sentence = position % 10 == 0 or position == n_words
        words.append(
            word
            + (
                ".\n"
                if ends_sentence and position % 30 == 0
                else ". " if ends_sentence else " "
            )
        )
    return "".join(words).strip()


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS) + "x"
    return " ".join(words)


def corrupt_text(text: str, corruption_type: int) -> str:
    """Apply one of four types of corruption to ``text``."""
    words = text.split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(word.strip(".") for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:4] * (len(words) // 4)),
    ][corruption_type % 4]


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
