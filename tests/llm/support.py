"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.queries import TOKENIZER
from pricelake.llm.tokenizer import resolve_tokenizer_path
from pricelake.schemas import INTEGER, TEXT, record
from tests.support import frame

DOCUMENT_SCHEMA = record(doc_id=INTEGER, text=TEXT, source=TEXT)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row hash score size count rank draw cell copies digest row_key stays node ids length start offset".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(str(seed))
    syllables = "ba co di fen gul ha jo ki lem mo nu pra ros su ti ver".split()

    def generate_word() -> str:
        word_id = int(5000 ** rng.random())
        return "".join(
            syllables[word_id >> shift & 15]
            for shift in range(0, word_id.bit_length(), 4)
        )

    return " ".join(
        generate_word() + rng.choice([""] * 9 + [",", "."]) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "It's  TWO words,\nÉTÉ \x1c \x00 é ΟΔΟΣ 漢字 \U0001f600 <|endoftext|>"),
    (6, "the same row twice over, word for word"),
    (6, "the same row twice over, word for word"),
    (7, "one id with a first text of its own"),
    (7, "and the same id with quite another one"),
    (None, "a row without an id is still a document"),
    (None, None),
    (-(2**63), "the least id there is"),
    (2**63 - 1, "the greatest id there is"),
    (8, generate_text("long", 60_000)),
    (9, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text, optional source) rows, with extra columns to expose name collisions."""
    return (
        frame(spark, DOCUMENT_SCHEMA, rows)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
        .repartition(partitions)
    )


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    """Return the token IDs for `text` by calling the tokenizer directly."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def spark_hash(text: str) -> int:
    """Return the same hash of `text` as Spark's `xxhash64`."""
    return int.from_bytes(xxhash.xxh64_digest(text, seed=42), signed=True)


def nulls_last(value: object) -> tuple:
    """Return a sort key that orders `None` last."""
    return value is None, value


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
