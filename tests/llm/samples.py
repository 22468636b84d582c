"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillwise.operators.rows import create_literal_table

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "row",
    "original",
    "word",
    "marked",
    "count",
    "key",
    "size",
    "range",
    "shard",
    "slot",
    "lines",
    "dropped",
    "ids",
    "names",
    "spans",
    "kept",
    "n_words",
    "n_tokens",
    "component_id",
    "revision",
    "tokenizer",
    "_first",
)


def prose(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeiklmnorstu", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = {
    -(2**63): prose(1, 30),
    -5: None,
    -4: "",
    -3: " \t\r\n\x0b\x0c",
    -2: "\n\none\n",
    -1: "Ünï ÇÖDÉ 東京 😀 a\x00b \x1f\x85 ▁x  y\r\n",
    2**62: "x" * 70_000,
    2**63 - 1: prose(2, 40_000),
}


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with null metadata and extra columns with conflicting names."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    metadata_columns = {
        name: lit(None).cast(data_type) for name, data_type in metadata_types.items()
    }
    df = create_literal_table(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), f"{key} is not a key"
    return rows_by_id
