"""Tests for the reports and the corpus pipeline, run against Parquet tables."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartsweep.llm import queries, queries_sql
from chartsweep.llm.pii_rules import find_base_spans
from chartsweep.llm.simhash import fingerprint
from chartsweep.llm.vocabulary import get_tokenizer_path
from chartsweep.sources.scratch import pin
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import assert_matches_sql, to_multiset, create_df, write_file

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}

REPORTS = [
    queries.packed_sequences,
    queries.archived_pages,
    queries.near_duplicate_texts,
    queries.encoded_texts,
    queries.near_duplicate_vectors,
    queries.personal_data,
    queries.duplicate_texts,
    queries.quality_scores,
    queries.document_shards,
    queries.document_token_counts,
    queries.filter_interactions,
    corpus_pipeline.run,
]


def database(folder, **tables):
    for name, schema in SCHEMAS.items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, report):
    assert report(spark, database(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "report",
    [queries.archived_pages, queries.duplicate_texts, queries.filter_interactions],
)
def test_reports_match_reference_sql(spark, data_dir, tmp_path, report):
    texts = [text for _, text in EDGE_CASE_ROWS] * 2
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    edge_case_db = database(tmp_path, documents=list(enumerate(texts)), pages=pages)
    for db_path in (str(data_dir / "sf0.01"), edge_case_db):
        sql = getattr(queries_sql, report.__name__.upper())
        assert_matches_sql(report(spark, db_path), db_path, sql)


def test_report_digests_match_actual_outputs(spark, tmp_path):
    # The address and the token are synthetic.
    text = 'Né à 10.1.2.3, a@example.org token = "9f86d081884c7d659a2feaa0c55ad015"'
    db_path = database(tmp_path, documents=[(1, text), (2, None)])
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    encoded = (
        1,
        len(ids),
        digest(" ".join(map(str, ids))),
        digest(tokenizer.decode(ids)),
    )
    assert set(to_multiset(queries.encoded_texts(spark, db_path))) == {
        encoded,
        (2, 0, *[digest("")] * 2),
    }
    base_spans = "email:15:28,ip:5:13"
    assert set(to_multiset(queries.personal_data(spark, db_path))) == {
        (1, 1, 1, 0, 0, digest(base_spans), f"{base_spans},secret:38:70"),
        (2, 0, 0, 0, 0, digest(""), ""),
    }
    sizes = to_multiset(
        queries.document_shards(spark, db_path), "doc_id", "size", "law"
    )
    assert set(sizes) == {(1, len(text.encode()) + 1, "key"), (2, 1, "key")}


def test_all_stages_handle_edge_cases_and_preserve_schema(spark):
    docs = input_docs = documents(spark, EDGE_CASE_ROWS)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = pin(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
    assert max(to_multiset(docs).values()) == 1
    assert to_multiset(
        pack(spark, docs, "").filter("start = 0"), "doc_id"
    ) == to_multiset(docs, "doc_id")


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.drop_exact_copies, [1, 2, 5, 5, None, None]),
        (corpus_pipeline.drop_near_copies, [2, 3, 5, 5, None, None]),
        (corpus_pipeline.redact_personal_data, []),
        (corpus_pipeline.pack_sequences, []),
    ],
)
def test_downstream_stages_handle_edge_cases_in_isolation(spark, stage, lost):
    docs = pin(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, "")
    if stage is corpus_pipeline.pack_sequences:
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes and not to_multiset(result) - to_multiset(
            docs
        )
    assert to_multiset(result, "doc_id") + Counter(lost) == to_multiset(docs, "doc_id")


def test_redaction_recomputes_character_count(spark):
    # The address is synthetic.
    rows = [
        (1, "🙂 ann@example.org", "en", "web", 17),
        (2, None, None, None, 5),
        (3, ""),
    ]
    docs = create_df(spark, SCHEMAS["documents"], rows)
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert set(to_multiset(redacted, "text", "n_chars")) == {
        ("🙂 [EMAIL]", 9),
        (None, None),
        ("", 0),
    }


def test_pipeline_packs_only_documents_that_pass_all_stages(spark, data_dir, tmp_path):
    rows = sample_rows(data_dir)
    prose_texts = [
        text for _, text in rows if text.count(" the ") > 20 and text.isascii()
    ]
    original = " ".join(" ".join(prose_texts[:4]).split()[::-1])
    # The address is synthetic, and the all-caps text is intentionally low quality.
    pii_text = (
        " ".join(prose_texts[4].split()[::-1]) + " Write to ann@example.org today."
    )
    injected = [original, original, original + " Again.", pii_text, "BUY!! NOW!! " * 40]
    assert (
        fingerprint(original.encode()) ^ fingerprint(injected[2].encode())
    ).bit_count() <= 3
    db_path = database(tmp_path, documents=[*rows, *enumerate(injected, start=1000)])
    corpus_pipeline.main([db_path, f"{tmp_path}/sequences"])
    ids_by_doc = {}
    for chunk in spark.read.parquet(f"{tmp_path}/sequences").orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u2").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert {doc_id for doc_id in texts if doc_id >= 1000} == {1000, 1003}
    assert texts[1003].endswith("Write to [EMAIL] today.")
    assert not [span for text in texts.values() for span in find_base_spans(text)]
    assert max(Counter(texts.values()).values()) == 1 and len(texts) > 0.7 * len(rows)
