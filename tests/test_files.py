"""CSV and JSON round trips keep every value, including awkward text and nulls."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from waterline.operators.fact import build_fact
from waterline.plans import jobs, runs
from waterline.session import work_root
from waterline.sources import files
from waterline.sources.tables import read_lines, read_masters


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_csv_round_trip_with_awkward_names(spark, data_root):
    data_dir = f"{data_root}/odd"
    fact = build_fact(read_lines(spark, data_dir), read_masters(spark, data_dir)).fact
    # Made-up names with a comma, quotes, a line break and accents, plus an empty string.
    odd = fact.limit(4).withColumn("product_name", F.element_at(
        F.array(F.lit('Lumora, "Pro"'), F.lit("Line\nbreak"), F.lit("Écla Tōric"), F.lit("")),
        (F.abs(F.hash("transaction_id")) % 4 + 1).cast("int")))
    table = fact.unionByName(odd.withColumn("transaction_id", F.concat("transaction_id", F.lit("-x"))))
    path = f"{work_root(spark)}/csv-{uuid.uuid4().hex[:8]}"
    files.write_csv(table, path)
    back = files.read_fact_csv(spark, path)
    assert back.dtypes == table.dtypes
    assert _rows(back) == _rows(table)


def test_programs_csv_parses_lists(spark, data_root):
    programs = read_masters(spark, f"{data_root}/odd").rebate_programs
    path = f"{work_root(spark)}/programs-{uuid.uuid4().hex[:8]}"
    files.write_csv(programs, path, single_file=True)
    back = files.read_programs_csv(spark, path)
    assert dict(back.dtypes)["eligible_families"] == "array<string>"
    assert back.count() == programs.count()


def test_feed_document_keeps_nulls(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    masters = read_masters(spark, data_dir)
    fact = build_fact(read_lines(spark, data_dir), masters).fact
    path = f"{work_root(spark)}/feed-{uuid.uuid4().hex[:8]}"
    sizes = {r["section"]: r["elements"] for r in jobs.write_feed_document(jobs.feed_document(fact, masters),
                                                                            path).collect()}
    text = "".join(r[0] for r in spark.read.text(path).collect())
    assert text.count('"quarterly"') == 1 and '"rb":' in text
    assert '"rn":null' in text or '"cp":null' in text or '"gr":null' in text
    assert sizes["quarterly"] == len(jobs.feed_quarterly(jobs.read_feed_document(spark, path)).collect())


def test_star_written_twice_keeps_one_copy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = f"{work_root(spark)}/star-{uuid.uuid4().hex[:8]}"
    first = {r["table_name"]: r["row_count"] for r in jobs.written_table_counts(
        jobs.write_star_schema(spark, data_dir, out)).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.written_table_counts(
        jobs.write_star_schema(spark, data_dir, out)).collect()}
    assert first == second
    masters = read_masters(spark, data_dir)
    assert first["sku_master"] == masters.sku_master.count()
    stored = spark.read.parquet(f"{out}/fact")
    assert {"year", "quarter"} <= set(stored.columns)
    assert _rows(files.read_fact(spark, f"{out}/fact")) == _rows(
        build_fact(read_lines(spark, data_dir), masters).fact)


def test_feed_stores_only_the_columns_it_reads(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    fact, masters = runs._stored_fact(spark, data_dir)
    whole, written, write = jobs.feed_document(fact, masters).collect(), [], files.write_parquet
    monkeypatch.setattr(files, "write_parquet", lambda df, path: (written.extend(df.columns), write(df, path)))
    assert runs.dashboard_feed(spark, data_dir).collect() == whole
    assert "net_revenue" in written and "transaction_id" not in written


def test_compressed_export_is_small_and_lossless(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    fact = build_fact(read_lines(spark, data_dir), read_masters(spark, data_dir)).fact
    root = f"{work_root(spark)}/csv-{uuid.uuid4().hex[:8]}"
    size = {}
    for compression in ("none", "gzip"):
        files.write_csv(fact, f"{root}/{compression}", compression=compression)
        size[compression] = spark.read.format("binaryFile").load(f"{root}/{compression}").agg(F.sum("length")).first()[0]
    assert size["gzip"] * 3 < size["none"]
    assert _rows(files.read_fact_csv(spark, f"{root}/gzip")) == _rows(fact)
