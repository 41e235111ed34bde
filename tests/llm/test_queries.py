"""Test built-in corpus queries on sample tables against reference results or held-out labels."""

import hashlib
import inspect
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidlens.llm import queries, warc
from bidlens.llm.token_ids import tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import collect_sorted
from tests.support.rows import read_table_rows

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def docs(sample_tables) -> list[dict]:
    return sorted(
        read_table_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    )


def encode_documents(docs: list[dict], tokenizer_name: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [tokenizer.encode(doc["text"], add_special_tokens=False).ids for doc in docs]


def test_language_accuracy_on_held_out_documents(spark, sample_tables, docs):
    actual = collect_sorted(queries.document_languages(spark, sample_tables))
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in docs]
    is_correct = np.array(
        [row["lang_pred"] == doc["lang"] for row, doc in zip(actual, docs)]
    )
    assert [row["held_out"] for row in actual] == held_out and is_correct[
        held_out
    ].mean() > 0.99
    assert np.mean([row["rejected"] for row in actual]) < 0.01


def test_toxicity_f1_on_held_out_documents(spark, sample_tables, docs):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_tables, "labels")
    }
    actual = collect_sorted(queries.document_toxicity(spark, sample_tables))
    assert [row["predicted"] for row in actual] == [
        row["score"] >= 0.3 for row in actual
    ]
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in actual if r["held_out"]
    )
    assert len(actual) == len(docs)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )


def test_benchmark_contamination_matches_brute_force(spark, sample_tables, docs):
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_tables, "benchmark")
    ]
    actual = collect_sorted(queries.benchmark_contamination(spark, sample_tables))
    expected = corpus.brute_force_contamination([doc["text"] for doc in docs], items)
    for row, (word_count, hit_positions, item_ids) in zip(
        actual, expected, strict=True
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert hit_positions == {
            n for span in row.pop("hit_spans") for n in range(*span.values())
        }
        assert list(row.values())[1:] == [
            word_count,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ]
    assert any(row["contaminated"] for row in actual)


def test_archived_pages(spark, sample_tables, tmp_path):
    rows = [tuple(page.values()) for page in read_table_rows(sample_tables, "pages")]
    rows += [(-1 - page_id, url, html) for page_id, url, html in rows[::3]]
    max_id_by_html = {html: page_id for page_id, _, html in sorted(rows)}
    data_dir = corpus.write_tables(tmp_path, pages=rows)
    actual = collect_sorted(queries.archived_pages(spark, data_dir), "page_id")
    for row, (page_id, _, html) in zip(actual, sorted(rows), strict=True):
        payload = html.encode()
        is_revisit = len(payload) >= 1000 and page_id != max_id_by_html[html]
        record_fields = (
            ["revisit", max_id_by_html[html]] if is_revisit else ["response", None]
        )
        digest = hashlib.sha1(payload).hexdigest()
        assert list(row.values()) == [page_id, len(payload), digest, *record_fields]


def test_pages_exceeding_default_record_limit_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc, "read_archives", partial(warc.read_archives, largest_record=2000)
    )
    # These pages are synthetic test data.
    html = "é" * 5000
    data_dir = corpus.write_tables(
        tmp_path, pages=[(1, None, html), (2, None, html), (3, None, "")]
    )
    actual = collect_sorted(queries.archived_pages(spark, data_dir), "page_id")
    digest = hashlib.sha1(html.encode()).hexdigest()
    assert [list(row.values()) for row in actual] == [
        [1, 10_000, digest, "revisit", 2],
        [2, 10_000, digest, "response", None],
        [3, 0, hashlib.sha1().hexdigest(), "response", None],
    ]


def test_raises_when_archived_page_cannot_be_read_back(
    spark, tmp_path, monkeypatch, capsys
):
    original_read = warc.read_archives

    # Simulate corruption by truncating the archive of a synthetic page.
    def truncate_and_read(archives, **options):
        (file,) = (tmp_path / "out").iterdir()
        file.write_bytes(file.read_bytes()[:-5])
        return original_read(archives, **options)

    monkeypatch.setattr(warc, "read_archives", truncate_and_read)
    data_dir = corpus.write_tables(tmp_path, pages=[(1, None, "page")])
    with pytest.raises(OSError, match="only 0 of 1"):
        queries.archived_pages(spark, data_dir, str(tmp_path / "out"))
    assert "Quarantined bytes" in capsys.readouterr().err


def test_near_duplicate_documents(spark, sample_tables, docs):
    actual = collect_sorted(queries.near_duplicate_documents(spark, sample_tables))
    expected = corpus.brute_force_duplicate_clusters([doc["text"] for doc in docs])
    assert [row["class_id"] for row in actual] == [
        docs[index]["doc_id"] for index in expected
    ]


def test_packed_documents(spark, sample_tables, docs):
    actual = collect_sorted(queries.packed_documents(spark, sample_tables), "offset")
    assert sorted(tuple(row.values())[:5] for row in actual) == [
        (doc["doc_id"], start // 2048, start, len(chunk), zlib.crc32(chunk))
        for doc, ids in zip(docs, encode_documents(docs, "word_bpe_49k.json"))
        for start in range(0, len(ids) + 1, 2048)
        for chunk in [np.array([*ids, 0][start : start + 2048], "<u4")]
    ]
    sequence_lengths = Counter()
    for row in actual:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) < 1.005 * sequence_lengths.total() / 2048
    )


def test_document_shards(spark, sample_tables, docs):
    actual = collect_sorted(queries.document_shards(spark, sample_tables))
    texts = [doc["text"].encode() for doc in docs]
    assert [row["size"] for row in actual] == [len(text) + 8 for text in texts]
    assert [row["text_crc32"] for row in actual] == list(map(zlib.crc32, texts))
    shard_sizes = Counter(row["shard"] for row in actual)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        len({row["shard"] for row, doc in zip(actual, docs) if doc["lang"] == "fr"})
        <= 16
    )


def test_near_duplicate_embeddings(spark, sample_tables, tmp_path):
    vectors = [row["embedding"] for row in read_table_rows(sample_tables, "embeddings")]
    vectors += [[*vector[:-1], 0.0] for vector in vectors[:100]]
    data_dir = corpus.write_tables(tmp_path, embeddings=list(enumerate(vectors)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert collect_sorted(
        queries.near_duplicate_embeddings(spark, data_dir), "vec_id"
    ) == [
        dict(
            vec_id=n,
            n_links=is_similar.sum() - 1,
            component_id=is_similar.argmax(),
            kept=is_similar.argmax() == n,
        )
        for n, is_similar in enumerate(unit_vectors @ unit_vectors.T >= 0.9)
    ]


def test_token_counts(spark, sample_tables, docs):
    actual = collect_sorted(queries.document_token_counts(spark, sample_tables))
    assert [tuple(row.values()) for row in actual] == [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 512)
        for doc, ids in zip(docs, encode_documents(docs, "byte_bpe_50k.json"))
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_query_runs_on_empty_tables(spark, tmp_path, query):
    assert query(spark, corpus.write_tables(tmp_path)).collect() == []
