"""Small test corpora and shared verification helpers. All text is synthetic."""

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm.tokens import vocabulary_path

_SYLLABLES = "an ber ca do él fi gu ha in jo ka lu mö ne or pa qui ra su te un ve wa ße 語".split()
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "count key shard slot size item part block tile content node host site label score keep "
    "class_id n_links removed_runs removed_spans kept fragments lines _key _row _salt a.b x`y"
).split()


def words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` random words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int) -> str:
    """Generate `n` random words grouped into sentences."""
    remaining_words, sentences = words(rng, n), []
    while remaining_words:
        sentence_length = rng.randint(5, 15)
        sentences.append(" ".join(remaining_words[:sentence_length]).capitalize() + ".")
        remaining_words = remaining_words[sentence_length:]
    return " ".join(sentences)


def make_edge_case_rows(
    texts: list[str | None],
) -> tuple[list[tuple], dict[int, str | None]]:
    """Build shuffled (doc_id, text) rows from `texts` plus edge cases.

    Return the rows and the documents expected after deduplicating by ID and dropping null IDs.
    """
    rng = random.Random(0)
    long_text = "\n".join(generate_text(rng, 12) for _ in range(5_000))
    edge_case_texts = [
        None,
        "",
        " \n\t ",
        "é",
        "\x00 <|endoftext|> 😀",
        long_text,
        "x" * 70_000,
    ]
    documents = dict(enumerate([*texts, *edge_case_texts]))
    documents |= {-5: "first", 2**62: "last", 9_001: "a", 9_002: None}
    invalid_id_rows = [
        (9_001, "a"),
        (9_001, "b"),
        (9_002, "text"),
        (None, "no id"),
        (None, None),
    ]
    rows = [*documents.items(), *invalid_id_rows, *list(documents.items())[:3]]
    return rng.sample(rows, len(rows)), dict(sorted(documents.items()))


def make_documents_df(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` if `clashing`."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    extra_columns = (
        [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return docs_df.select("*", *extra_columns).coalesce(3)


def token_ids(
    vocabulary_name: str, texts: dict[int, str | None]
) -> dict[int, list[int]]:
    """Encode each full text directly with the tokenizer and append the end token (ID 1)."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)}


def checksum(ids: list[int]) -> int:
    """Return the CRC-32 of the IDs encoded as little-endian 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())
