import os
import re
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supplyscope.llm import jobs, warc_store
from supplyscope.session import work_folder


def test_archive_round_trip(spark):
    big, small = "<p>é</p>" * 200, "<p></p>"  # invented pages
    pages = [(1, "http://a/", big), (5, "http://b/\r\nX: y", big), (3, None, big), (2, "u", small), (4, "u", small), (6, "u", None), (5, "http://b/\r\nX: y", big), (None, "n", big)]
    folder = work_folder(spark, "test_archive")
    warc_store.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    want = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        again = len(body) >= 1000 and page_id != 5
        want.append((page_id, len(body), sha1(body).hexdigest(), "revisit" if again else "response", 5 if again else None))
    assert sorted(map(tuple, warc_store.read_index(spark, folder).collect()), key=str) == sorted(want, key=str)
    for r in warc_store.read_records(spark, folder).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and b"X" not in fields
        assert re.fullmatch(rb"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields[b"WARC-Date"])
        block = rest[: int(fields[b"Content-Length"])]
        assert rest[len(block) :] == b"\r\n\r\n"
        assert block == (bytes(r.payload) if fields[b"WARC-Type"] == b"response" else b"")


def test_archive_index_reads_the_rebuilt_records(spark):
    folder, damaged = work_folder(spark, "test_archive"), work_folder(spark, "test_archive")
    warc_store.write_archive(spark.createDataFrame([(1, "u", "<p>invented</p>")], "page_id long, url string, html string"), folder)
    spark.read.parquet(f"{folder}/payloads").write.parquet(f"{damaged}/payloads")
    # made up for this test: a header that cuts its record short
    short = F.regexp_replace("header", "Content-Length: 15", "Content-Length: 9").alias("header")
    spark.read.parquet(f"{folder}/headers").select(short, "sha256").write.parquet(f"{damaged}/headers")
    assert warc_store.read_index(spark, folder).count() == 1
    with pytest.raises(Exception, match="differs from the digest"):
        warc_store.read_index(spark, damaged).collect()


def test_urls_cannot_forge_header_fields(spark):
    # Made-up addresses that hold separators followed by header fields.
    urls = [f"http://a/{c}WARC-Refers-To: <urn:page:9>{c}WARC-Payload-Digest: sha1:00" for c in "\u2028\u2029\x85\n\r\x0b"]
    pages = spark.createDataFrame([(i, u, "<p>invented</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    folder = work_folder(spark, "test_archive")
    warc_store.write_archive(pages, folder)
    found = warc_store.read_index(spark, folder).collect()
    assert len(found) == len(urls) and all(r.refers_to is None and r.record_type == "response" for r in found)


def test_toxicity_stage_keeps_a_column_of_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "777 AS score", "7 AS Toxicity")
    kept = corpus_pipeline.drop_toxic_documents(spark, docs, small_dir)
    assert kept.columns == docs.columns and kept.where("score = 777 AND Toxicity = 7").count() == kept.count() > 0


def test_stages_send_long_texts_in_small_batches(spark, small_dir):
    docs = spark.range(0, 40, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"))
    corpus_pipeline.drop_repeated_lines(spark, docs, small_dir)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    sent = docs.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in sent) == 40
    assert max(r.size for r in sent) < 5_000_000


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small_dir)
        assert kept.columns == docs.columns, name
        assert 0.5 * before < kept.count() <= before
    last = corpus_pipeline.run(spark, small_dir)
    assert last.count() == kept.count() and not last.where("not round_trip or size(ids) <> n_tokens").count()


def test_jobs_run_over_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (
        jobs.sentencepiece_round_trip, jobs.toxicity_scores, jobs.near_duplicates, jobs.repeated_bytes, jobs.quality_scores,
        jobs.token_binary_store, jobs.repetition_rules, jobs.benchmark_contamination, jobs.repeated_line_removal,
    ):
        assert len(job(spark, folder).collect()) == docs, job.__name__
    assert jobs.web_archive(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert corpus_pipeline.run(spark, folder).count() > 0
