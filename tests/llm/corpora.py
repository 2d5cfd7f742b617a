"""Synthetic document generators and reference implementations for testing the operators."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\0 \0",
    "é ß 漢字 🙂\u00a0x",
    "12 34",
    "a\n\na\n a",
]

# Syllables for four synthetic languages. Each pair (en/de, fr/es) overlaps heavily.
SYLLABLES = {
    "en": "th er ing st an he wh ly".split(),
    "de": "sch er ung st an ein ü ge".split(),
    "fr": "le ou ion que la eau é ai".split(),
    "es": "le os ión que la ado ñ rr".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hash_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_removed] = [f"new{rng.randrange(10**6)}"] * n_added
    return " ".join(words)


def generate_shared_prefix_pairs(prefix: str, n_texts: int) -> list[str]:
    """Generate texts with a common prefix and 41-word suffixes that overlap only within a pair (by 2/3)."""

    def build_suffix(doc_id: int) -> str:
        pair_id = doc_id // 2
        return " ".join(
            f"b{pair_id}x{pos}" if pos % 3 else f"a{doc_id}x{pos}" for pos in range(41)
        )

    return [f"{prefix} {build_suffix(doc_id)}" for doc_id in range(n_texts)]


def generate_overlapping_texts(seed: int, n_texts: int) -> list[str | None]:
    """Generate texts that overlap at random lengths and offsets, plus periodic and edge-case texts."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 90, lang).split() for lang in SYLLABLES]

    def generate_segment() -> str:
        if rng.random() < 0.5:
            return generate_text(rng, rng.randrange(50))
        start = rng.randrange(60)
        return " ".join(rng.choice(passages)[start : start + rng.randrange(50)])

    texts = [
        "\n".join(generate_segment() for _ in range(rng.randint(1, 5)))
        for _ in range(n_texts)
    ]
    periodic_texts = [
        "a" * 1500,
        "ab " * 700,
        "\0" * 300,
        (generate_text(rng, 40) + " ") * 2,
    ]
    return [*texts, *texts[:3], *periodic_texts, *EDGE_CASE_TEXTS]


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}
