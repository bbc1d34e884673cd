"""Cases in which rows or text once went missing without an error."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from capitrack import jobs
from capitrack.plans import harvest
from capitrack.plans.reports import read_report, write_report
from capitrack.streaming.harvest_stream import _stream_table
from tests.conftest import data_root


def test_stream_reads_a_folder_of_part_files(spark, scratch):
    history = spark.read.parquet(f"{data_root()}/sf0.001/history.parquet")
    history.repartition(3).write.parquet(f"{scratch}/history.parquet")
    rows = _stream_table(spark, scratch, "history")
    query = rows.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert spark.read.parquet(f"{scratch}/out").count() == history.count()


def test_report_keeps_outer_spaces_and_backslashes(spark, scratch):
    texts = ["  a ", "\\N", "\\\\N", "\\x", "", None, 'say "no"\nthen']
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    write_report(df, os.path.join(scratch, "r"))
    assert sorted(map(tuple, read_report(spark, os.path.join(scratch, "r"), df.schema).collect())) == list(enumerate(texts))


def test_audit_compares_with_the_folder_just_before(spark):
    root = f"{data_root()}/sf0.01"
    manifest = spark.read.parquet(f"{root}/manifest.parquet")
    latest, before = harvest.latest_folder(manifest)
    again, earlier = harvest.latest_folder(manifest, str(before))
    assert again == before and earlier < before < latest and isinstance(earlier, dt.date)
    expected = harvest.manifest_audit(manifest, before, earlier).count()
    assert jobs.manifest_audit(spark, root, folder=before).count() == expected


def test_board_name_keeps_its_hyphens(spark, scratch):
    from capitrack.toolkit import jobs as toolkit
    headers = spark.read.parquet(f"{data_root()}/sf0.001/form_headers.parquet").limit(1)
    headers.withColumn("board_number_name", F.lit("20 - Saint-Jean")).write.parquet(f"{scratch}/form_headers.parquet")
    row = toolkit.split_column(spark, scratch).first()
    assert (row.board_label, row.board_name) == ("20", "Saint-Jean")
