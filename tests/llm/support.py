"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stageflow.llm.counting import join_counts

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12345 ?!",
    "one",
    "One  TWO\x0bthree\x0cfour",
    "it's 'quoted', isn't it...  \n\n  Ünï cödé\u00a0 \u3000 日本語の文 🙂🙂 x\x00y\x1c z",
    "before <|endoftext|>  <|endoftext|>after.",
    "x" * 3000,
    "again " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score count block digest node label rank length offset sequence_id row host canonical item shard".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows, adding columns whose names collide with the operators' internal columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types.items())
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in column_types}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_columns)


def enforce_max_block_size(monkeypatch, module, rows: int) -> None:
    """Patch the module's ``join_counts`` to fail if any block has more than ``rows`` rows."""

    def checked_join_counts(texts, explode, *args):
        def checked_explode(block):
            assert len(block) <= rows
            return explode(block)

        return join_counts(texts, checked_explode, *args)

    monkeypatch.setattr(module, "join_counts", checked_join_counts)


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu va ze",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def spaced(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
