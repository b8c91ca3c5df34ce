import pytest

from tests.llm.support import CORPUS_TABLES, read_rows, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(data_dir, tmp_path_factory) -> str:
    """Copy the smallest corpus, adding nulls to every non-ID column and some edge-case rows."""
    source_dir = str(data_dir / "sf0.001")
    tables = {name: read_rows(source_dir, name) for name in CORPUS_TABLES}
    for records in tables.values():
        for offset, name in enumerate(list(records[0])[1:]):
            for record in records[offset::17]:
                record[name] = None
    long_text = "\n".join(row["text"] or "" for row in tables["documents"][:60])
    texts = [
        "",
        " \t\n",
        "ÉCOLE",
        "École",
        "école",
        "a\0b",
        "🔑 key",
        "Short item!",
        long_text,
    ]
    tables["documents"] += [
        {"doc_id": 900 + i, "text": text} for i, text in enumerate(texts)
    ]
    tables["benchmark"] += [
        {"item_id": 100, "text": "short ITEM"},
        {"item_id": 101, "text": "?"},
    ]
    urls = [
        "",
        "junk",
        "x://",
        "http://ORG",
        "http://A.Example.ORG/es/x?u=http://com/de/",
    ]
    tables["pages"] += [
        {"page_id": 900 + i, "url": url, "html": ""} for i, url in enumerate(urls)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), source_dir, **tables)


@pytest.fixture(scope="session")
def empty_corpus(sample_corpus, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), sample_corpus)
