"""Streaming ingest: results equal the batch jobs across batches and restarts."""

from __future__ import annotations

import os
import tempfile

from newsframe.operators import corpus as C
from newsframe.operators import profile as PR
from newsframe.plans import streams
from newsframe.sources import tables
from newsframe.streaming import ingest
from tests.conftest import rows


def test_dedup_and_monthly_counts_survive_restarts(spark, sf001):
    raw = tables.news_articles(spark, sf001)
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "in")
    # Late ids first: files arrive out of id order and in several batches.
    parts = [raw.where(f"article_id % 4 = {k}") for k in (3, 1, 0, 2)]
    for k, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(source, f"part{k}"))
    run = lambda: (ingest.dedup_stream(spark, source + "/*", f"{work}/dedup", f"{work}/ck1", files_per_batch=1)
                   .awaitTermination(),
                   ingest.monthly_count_stream(spark, source + "/*", f"{work}/monthly", f"{work}/ck2",
                                               files_per_batch=1).awaitTermination())
    run()
    for k, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(source, f"part{k}"))
    run()
    run()
    want = rows(C.dedup_first(C.dated(raw)).select("article_id", "label", "parsed_date"))
    assert rows(ingest.dedup_result(spark, f"{work}/dedup")) == want
    assert rows(ingest.monthly_count_result(spark, f"{work}/monthly")) == rows(PR.monthly_counts(C.dated(raw)))


def test_jobs_read_a_file_and_a_folder_of_part_files(spark, sf0001, tmp_path):
    raw = tables.news_articles(spark, sf0001)
    raw.repartition(3).write.parquet(f"{tmp_path}/news_articles.parquet")
    want = rows(C.dedup_first(C.dated(raw)).select("article_id", "label", "parsed_date"))
    for folder in (str(tmp_path), sf0001):
        assert rows(streams.streaming_dedup(spark, folder)) == want
        assert rows(streams.streaming_monthly_counts(spark, folder)) == rows(PR.monthly_counts(C.dated(raw)))
