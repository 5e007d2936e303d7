"""Small test corpora. All words, texts and corrupted bytes are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th ing er st ow ck an sh or ed".split(),
    "south": "ci ón ar ez ña do la mi ue rr".split(),
    "east": "ко ла ми ст на пр ов ые жи ть".split(),
}

# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "score lang_pred predicted row value parts features length rank count size content item host "
    "template n_tokens component root node block chance digest"
).split()

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def words(seed: object, count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, language: str = "north") -> str:
    return " ".join(words(seed, count, language))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "1234 ?!"),
    (905, "word"),
    (906, "nul\x00 \U0001f600 漢字 <|endoftext|>  two spaces "),
    (907, generate_text("long", 30_000)),
    (908, "x" * 5_000),
    (909, generate_text("twice", 20)),
    (909, generate_text("twice", 20)),
    (None, generate_text("nameless", 20)),
    (-(2**63), generate_text("least", 20)),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, extra string columns and `CLASHING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *extra_cols], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))
