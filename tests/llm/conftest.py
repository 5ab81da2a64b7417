import math
from pathlib import Path

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_test_documents,
    table,
    add_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def write_tables(spark, output_dir: Path, rows: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        add_conflicting_columns(table(spark, rows.get(name, []), schema)).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory) -> str:
    rows = {
        "documents": make_test_documents(),
        "labels": [
            *((doc_id, 1) for doc_id in range(30)),
            (300, 0),
            (302, 0),
            (303, None),
        ],
        "embeddings": [
            (0, [0.5, 1.0]),
            (1, [1.0, 1.0]),
            (2, None),
            (3, [None, 1.0]),
            (50, [math.nan, 1.0]),
        ],
        "pages": [(0, None, None), (1, "https://example.test", "<p>One &amp; all")],
    }
    return write_tables(spark, tmp_path_factory.mktemp("planted"), rows)


@pytest.fixture(scope="session")
def textless_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("textless"), {})
