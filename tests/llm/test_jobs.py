"""The corpus jobs and the pipeline over a small folder of tables: columns, types, and what each stage keeps."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tickerlake.llm import jobs, storage

COLUMNS = {
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.token_file_documents: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.exact_duplicate_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.document_licences: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    jobs.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.document_fingerprints: "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double",
    jobs.packed_documents: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    jobs.aligned_tokens: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string",
    jobs.byte_pair_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.benchmark_neighbours: "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory) -> str:
    """Documents with made-up insults, among them rows without an id or with the same one, and their labels."""
    folder = str(tmp_path_factory.mktemp("tables"))
    more = []
    for i in range(400):
        insult = " zilch grubber" if i % 8 == 0 else ""
        more.append((1000 + i, " ".join(f"w{i * n % 331}" for n in range(1, 40)) + insult, "en", "s", None, "taken"))
    more += [(None, "zilch grubber w1", "en", "s", None, "taken"), (None, more[3][1], "en", "s", None, "taken"), more[5]]
    rows = odd.union(spark.createDataFrame(more, odd.schema))
    rows.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(text.endswith("grubber"))) for i, text, *_ in more[:400]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_jobs_return_their_columns(spark, tables, job):
    found = job(spark, tables)
    types = dict(found.dtypes)
    assert {name: types[name] for name in (part.split()[0] for part in COLUMNS[job].split(", "))} == dict(
        part.split() for part in COLUMNS[job].split(", ")
    )
    assert found.count() > 0


def test_each_stage_decides_on_every_row(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        result.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept[name] = docs
        assert name == "packing" or docs.columns == columns
    texts = {name: [r.text or "" for r in rows.collect()] for name, rows in kept.items() if name != "packing"}
    assert not any("grubber" in text for text in texts["toxicity"])  # also the one without an id
    assert len(texts["toxicity"]) == spark.read.parquet(f"{tables}/documents.parquet").count() - 51
    plain = [" ".join(text.replace("\n", " ").split(" ")) for text in texts["exact dedup"]]
    assert len(plain) == len(set(plain)) and set(texts["exact dedup"]) <= set(texts["toxicity"])
    assert set(texts["mixing"]) <= set(texts["near dedup"]) < set(texts["exact dedup"])
    assert {r.doc_id for r in kept["packing"].collect()} == {r.doc_id for r in kept["mixing"].collect()}


def test_stores_take_the_names_that_spark_gives_them():
    store, path = storage.open_store("s3a://bucket/folder?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/folder"
