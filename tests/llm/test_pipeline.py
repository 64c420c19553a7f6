"""The corpus in this module, including its abusive texts, is synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import random_words
from tests.support import collect_rows, collect_values

FOOTER = "Subscribe to our newsletter for more stories like this one"


def write_corpus(folder, rows, labels, benchmark_items):
    def write_parquet(name, columns, records):
        schema = pa.schema(
            {
                column: pa.string() if column in ("text", "source") else pa.int64()
                for column in columns
            }
        )
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(columns, record)) for record in records], schema
            ),
            folder / f"{name}.parquet",
        )

    extra_columns = ["score", "n_removed", "kept", "size", "text_hash"]
    documents = [
        (
            doc_id,
            text,
            [None, "a", "b"][(doc_id or 0) % 3],
            len(text or ""),
            *[7] * len(extra_columns),
        )
        for doc_id, text in rows
    ]
    write_parquet(
        "documents", ["doc_id", "text", "source", "n_chars", *extra_columns], documents
    )
    write_parquet("labels", ["doc_id", "toxic"], labels)
    write_parquet("benchmark", ["item_id", "text"], benchmark_items)
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    texts = {doc_id: " ".join(random_words(rng, 150)) for doc_id in range(200)}
    toxic_ids = set(range(100, 130))
    question = " ".join(random_words(rng, 15))
    texts |= {
        doc_id: f"{texts[doc_id]} you stupid idiot, worthless scum"
        for doc_id in toxic_ids
    }
    texts |= {
        1: f"{texts[1]}\n{FOOTER}",
        2: f"{texts[2]}\n{FOOTER}!",
        4: texts[3],
        6: f"{texts[5]} and some more",
    }
    texts |= {7: f"{texts[7]} {question}", 8: None, 9: "", None: "without an id"}
    rows = [*texts.items(), (10, texts[10])]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(0, 200, 2)],
        [(1, question)],
    )

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert filtered_docs.dtypes == docs.dtypes
        removed_ids.append(
            set(collect_values(docs, "doc_id"))
            - set(collect_values(filtered_docs, "doc_id"))
        )
        docs = filtered_docs
    assert removed_ids == [toxic_ids, {4}, {6}, {7}]
    assert collect_values(docs.filter(docs.text.contains(FOOTER)), "doc_id") == [1]
    assert docs.filter(
        "n_chars != length(text) OR score + n_removed + kept + size + text_hash != 35"
    ).isEmpty()
    assert docs.filter("doc_id = 10").count() == 1

    blocks = collect_rows(corpus_pipeline.run(spark, data_dir), "doc_ids", "n_words")
    assert {doc_id for doc_ids, _ in blocks for doc_id in doc_ids} <= set(
        collect_values(docs, "doc_id")
    )
    total_words = sum(
        len((text or "").split()) for text in collect_values(docs, "text")
    )
    assert 0 <= 1.5 * total_words - sum(count for _, count in blocks) < 3


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()
