"""Fixtures for the sample, edge-case and empty corpus directories."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}


def _build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build synthetic tables with nulls, blank values, duplicate rows and duplicate content."""
    rng = random.Random(1)
    passage = generate_text(rng, 70)
    question = generate_text(rng, 14)
    page = f"<p>{generate_text(rng, 40)}</p>"
    texts = [
        None,
        "",
        " \t\n",
        passage,
        passage,
        f"Ä {passage.upper()}",
        f"x {passage} y",
    ]
    texts += [f"so: {question}!", "Short, one"]
    documents = [
        (doc_id, text, None, [None, "b", "a"][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://A.Example.ORG/es/1?q",
        "x://example.org",
    ]
    urls += ["x://a.com/de/\r\nb", "://org/#"]
    htmls = [None, "", page, page, "<p>short</p>", "<p>short</p>", page]
    pages = [
        (page_id, url, html)
        for page_id, (url, html) in enumerate(zip(urls, htmls, strict=True))
    ]
    vectors = [
        [1.0, 0.0],
        None,
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, 0.0],
        [0.0, 2.0],
        [],
        [1.0],
    ]
    return {
        "documents": [
            *documents,
            documents[4],
            (None, passage, "en", "a", 1),
            (7, generate_text(rng, 30_000), "en", "é", 2),
        ],
        "pages": [*pages, pages[2], pages[3], (None, "x://com/fr/", page)],
        "benchmark": [
            (10, question),
            (9, question),
            (9, question),
            (2, "short ONE"),
            (3, None),
            (4, "?"),
            (None, "y"),
        ],
        "labels": [
            (3, 1, 0),
            (3, 1, 0),
            (5, None, 1),
            (8, 0, None),
            (None, 1, 1),
            (99, 1, 1),
            (1, 0, 0),
        ],
        "embeddings": [
            *[(50 * i, vector, None) for i, vector in enumerate(vectors)],
            (None, [1.0, 1.0], 1),
        ],
    }


def _write_corpus(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return the directory containing the sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables and return their directory."""
    return _write_corpus(
        _build_edge_case_tables(), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return _write_corpus({}, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    """Parametrize a test over all three corpus directories."""
    return request.getfixturevalue(f"{request.param}_corpus")
