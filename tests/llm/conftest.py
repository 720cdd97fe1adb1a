"""Shared dataset fixtures for the corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DATASETS = ("documents.parquet", "pages.parquet", "benchmark.parquet")


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> Path:
    """The sample corpus, with nulls injected into every column except the ids."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in DATASETS:
        table = pq.read_table(data_root / "sf0.01" / name)
        rows = table.to_pylist()
        for offset, column in enumerate(table.column_names[1:]):
            for row in rows[offset :: 37 + offset]:
                row[column] = None
        pq.write_table(pa.Table.from_pylist(rows, table.schema), output_dir / name)
    return output_dir


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> Path:
    """Empty versions of the corpus datasets."""
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in DATASETS:
        pq.write_table(
            pq.read_schema(data_root / "sf0.01" / name).empty_table(), output_dir / name
        )
    return output_dir
