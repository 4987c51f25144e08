"""Fixtures for edge-case and empty corpus tables. All data, including the secrets, is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import prose

# Column names the operators use internally, added to the inputs to detect collisions.
COLLIDING_COLUMN_NAMES = "identity count row group kept n_words fingerprint words word spans ids key doc digest score node".split()


def _write(data_dir: Path, table_name: str, columns: str, rows: list[tuple]) -> None:
    data = dict(zip(columns.split(), zip(*rows, strict=True), strict=True))
    pq.write_table(
        pa.table(data | {name: [name] * len(rows) for name in COLLIDING_COLUMN_NAMES}),
        data_dir / f"{table_name}.parquet",
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    benchmark_text = prose("quoted", 20)
    texts = [prose(seed) for seed in range(30)]
    texts += [
        None,
        "",
        " \n\t ",
        "one",
        texts[0],
        texts[1].upper(),
        prose("long", 60_000),
        "x" * 300_000,
    ]
    texts += [
        "again and " * 40,
        " | ".join(prose("table").split()),
        "\x00 😀 İ K   \r\n" + prose("odd"),
    ]
    texts += [
        f"{prose('cheat')} {benchmark_text}",
        f"{prose('leak')} token = 'abcdef0123456789abcdef01' MIT\nLicense",
    ]
    docs = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    docs += [
        docs[2],
        docs[2],
        (3, prose("same id"), "en", "web"),
        (None, prose("no id"), "en", "web"),
    ]
    docs += [
        (None, texts[4], "en", "web"),
        (100, prose("nowhere"), None, None),
        (None, None, None, None),
    ]
    docs_with_length = [(*doc, None if doc[1] is None else len(doc[1])) for doc in docs]
    _write(data_dir, "documents", "doc_id text lang source n_chars", docs_with_length)

    items = [
        (9, benchmark_text),
        (10, benchmark_text),
        (10, benchmark_text),
        (1, None),
        (2, "..."),
        (3, "ONE"),
        (None, "again and again"),
    ]
    _write(data_dir, "benchmark", "item_id text", items)
    labels = [(doc_id, 1, 0) for doc_id in (*range(10), 0, 30, 31, 36)] + [
        (None, 1, 0),
        (11, None, None),
        (12, 1, 1),
    ]
    _write(data_dir, "labels", "doc_id quality toxic", labels)

    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10
    bodies = [
        page,
        page,
        None,
        "",
        "é" * 50,
        "é" * 50,
        "a" * 99,
        "a" * 99,
        prose("page", 200_000),
    ]
    pages = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    pages += [
        pages[0],
        pages[1],
        (None, None, page),
        (-1, "http://example.com/a b\r\nWARC-Type: forged", "<p>"),
    ]
    _write(data_dir, "pages", "page_id url html", pages)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, odd_corpus) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_path in Path(odd_corpus).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), data_dir / table_path.name
        )
    return str(data_dir)
