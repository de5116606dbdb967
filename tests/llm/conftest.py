from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes corpus tables from tuples. Omitted tables are empty and omitted columns are null."""

    def write_corpus(**tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, columns in SCHEMAS.items():
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> dict[str, list[tuple]]:
    """Return the sample tables as lists of tuples, keeping only ``doc_id`` and ``text`` for documents."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    rows = {
        name: [tuple(row.values()) for row in table] for name, table in tables.items()
    }
    return rows | {"documents": [row[:2] for row in rows["documents"]]}
