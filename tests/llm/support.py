"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "É é İ ß joined words \x00 \x1c 👗",
    "\n\nline\r\nline\r\nline\n \n \n# a | b",
    "x" * 70_000,
    " ".join(f"w{i % 7_001}" for i in range(30_000)),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_lowercase(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWER))


class TextGenerator(random.Random):
    """Generate text from synthetic words with a Zipf-like frequency distribution."""

    def __init__(
        self, seed: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
    ):
        super().__init__(seed)
        syllable_list = syllables.split()
        rng = random.Random(syllables)
        long_words = (
            "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
            for _ in range(3_000)
        )
        self.vocabulary = [*syllable_list, *long_words]
        self.weights = [1 / rank for rank in range(2, len(self.vocabulary) + 2)]

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, self.weights, k=count)

    def sentence(self, num_words: int = 12) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def article(self, num_lines: int = 4) -> str:
        return "\n".join(
            f"{self.sentence()} {self.sentence()}" for _ in range(num_lines)
        )

    def edited(
        self, text: str, num_edits: int, replacements: list[str] | None = None
    ) -> str:
        words = text.split(" ")
        for i in self.sample(range(len(words)), num_edits):
            words[i] = (
                self.choice(replacements)
                if replacements
                else f"new{self.randrange(10**9)}"
            )
        return " ".join(words)


def documents(spark, texts, ids=None, **columns) -> DataFrame:
    """Build a DataFrame of `doc_id` (0, 1, ... by default), `text` and extra string columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, **string_columns})
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(
        dict.fromkeys([*names, "key", "doc", "row", "count", "a.b"], lit("mine"))
    )


def records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by `key` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
