"""Test corpus helpers. All texts, chat turns and credentials in these tests are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ne ri so tu mal ver ing sch é".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "note Note_ plan text_hash block words start size score encoded draw spans a.b".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int, vocabulary: Sequence[str] = VOCABULARY) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower_case else text
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows and add the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert [list(row) for row in actual] == [
        [f"my {name}" for name in CONFLICTING_COLUMNS]
    ]


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
