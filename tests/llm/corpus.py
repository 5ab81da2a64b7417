"""Synthetic texts and small DataFrame helpers for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ska ul tor vik en bra holm rud sen da".split(),
    "south": "ma li no ri a zo pe llo en da".split(),
    "east": "ко ва ни ще ло ду ри мя ст же".split(),
}

# A fake credential, used only in tests.
FAKE_SECRET = 'token = "madeup0123456789"'

# A synthetic 5-gram whose hash has 32 leading zero bits, which happens for about one n-gram in four billion.
ZERO_RUN = "the cab numbers 22332 93092"

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id size Score salt salts bucket label rate target place found document row spans n_tokens token_ids n_words "
    "_fields _id _source _document _found _language _score _salt a.b c`d"
).split()


def generate_text(seed: object, num_words: int = 60, language: str = "north") -> str:
    """Generate sentences in a synthetic language, a few per line."""
    rng = random.Random(f"{seed}{language}")
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    separators = [
        *rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words - 1),
        ".",
    ]
    return "".join(
        token + separator for token, separator in zip(tokens, separators, strict=True)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def make_test_documents() -> list[tuple]:
    """Build 60 clean documents plus duplicates (ids 100+), a leaked secret (200), and null or letterless rows (300+)."""
    languages = list(SYLLABLES)
    clean = [
        (
            doc_id,
            generate_text(doc_id, 120, languages[doc_id % 3]),
            languages[doc_id % 3],
            "clean",
        )
        for doc_id in range(60)
    ]
    edge_cases = [
        (100, clean[0][1], "north", "mirror"),
        (101, replace_random_words(clean[0][1], 1, 1), "north", "mirror"),
        (
            200,
            f"{generate_text(200)} {FAKE_SECRET} {generate_text(201)}",
            "north",
            "clean",
        ),
        (300, None, "north", "clean"),
        (301, "", None, None),
        (302, "404 - 500", "south", "clean"),
        (303, generate_text(303, 120, "east"), None, None),
    ]
    return [
        (*row, len(row[1]) if row[1] else None)
        for row in [*clean, clean[1], *edge_cases]
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    existing_cols = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name.lower() not in existing_cols
        }
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def assert_extra_columns_preserved(
    df: DataFrame, replaced_cols: Sequence[str] = ()
) -> None:
    first_row = df.first().asDict()
    assert all(
        first_row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name not in replaced_cols
    )
    assert len({name.lower() for name in df.columns}) == len(df.columns)
