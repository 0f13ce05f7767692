import pytest

from rainledger.llm.vocabulary import load_pieces
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    generate_random_text,
    write_corpus,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


@pytest.fixture(scope="session")
def pieces():
    return load_pieces()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    items = [
        (1, generate_random_text(10, 50)[40:160]),
        (1, "two, THREE"),
        (20, "two three"),
        (3, None),
        (4, "?"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=(DOCUMENTS, EDGE_CASE_DOCUMENTS),
        benchmark=(BENCHMARK, [*items, (None, "34"), items[0]]),
        labels=(
            LABELS_SCHEMA,
            [(5, 1, 0), (8, 1, None), (8, 1, 0), (10, None, 0), (None, 1, 0)],
        ),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    schemas = {
        "documents": DOCUMENTS,
        "benchmark": BENCHMARK,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }
    tables = {name: (schema, []) for name, schema in schemas.items()}
    return write_corpus(tmp_path_factory.mktemp("nothing"), **tables)
