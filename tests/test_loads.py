"""Export loading: header binding, quoting, quarantine and exactly-once batches."""

import pytest
from pyspark.sql import functions as F

from brute import parse_exports
from cardrisk.plans import loads
from cardrisk.sources.exports import LINE_SCHEMA, parse_export_lines
from cardrisk.sources.tables import append_batch, committed_batches, read_appended

# Made-up export lines exercising the parsing rules.
HEADER_A = "merch,amount,transaction_time,name_1,name_2,post_code,street,target"
EDGE_LINES = [
    ("a.csv", 1, "﻿" + HEADER_A + "\r"),
    ("a.csv", 2, 'fraud_X,12.50,2025-01-01 10:00,Ann,Lee,01234,"1 Main St, Apt 2",0\r'),
    ("a.csv", 3, '"Shop ""Best""",,2025-01-01 11:00,Bo,Ng,00001,2 Elm St,1'),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER_A),
    ("a.csv", 6, "Shop,1.0,2025-01-01 12:00,Cy,Oh,99999,3 Oak St"),
    ("a.csv", 7, 'Shop,"1.0,2025-01-01 12:00,Cy,Oh,99999,3 Oak St,0'),
    ("a.csv", 8, "Shop,abc,2025-01-01 12:00,Cy,Oh,99999,3 Oak St,0"),
    ("a.csv", 9, "Shop,2e1,2025-01-01 12:00,Cy,Oh,99999,3 Oak St,x"),
    ("a.csv", 10, ",3.5,2025-01-01 13:00,Di,Po,,4 Ash St,0"),
    ("b.csv", 1, "transaction_time,merch,cat_id,amount,name_1,name_2,gender,street,one_city,us_state,post_code,"
                 "lat,lon,population_city,jobs,merchant_lat,merchant_lon,target"),
    ("b.csv", 2, '2025-02-01 09:00,M1,travel,10,Ed,Qu,M,"5 Pine, Unit 3",Town,TX,00501,30.1,-97.2,1200,'
                 '"Chef, head",30.2,-97.3,1'),
    ("b.csv", 3, "2025-02-01 09:00,M1,travel,10,Ed,Qu,M,5 Pine,Town,TX,00501,30.1,-97.2,1.5,Chef,30.2,-97.3,1"),
]


def test_edge_lines_match_brute_force(spark):
    lines = spark.createDataFrame(EDGE_LINES, LINE_SCHEMA)
    parsed = parse_export_lines(lines)
    got = {(r.file_name, r.line_number): r.asDict() for r in parsed.rows.collect()}
    want_rows, want_bad = parse_exports(EDGE_LINES)
    assert set(got) == {(r["file_name"], r["line_number"]) for r in want_rows}
    for r in want_rows:
        g = got[(r["file_name"], r["line_number"])]
        assert {k: g[k] for k in r} == r
    assert sorted((r.file_name, r.line_number) for r in parsed.quarantine.collect()) == sorted(want_bad)
    row2 = got[("a.csv", 2)]
    assert (row2["street"], row2["post_code"], row2["amount"], row2["cat_id"]) == ("1 Main St, Apt 2", "01234", 12.5, None)
    assert got[("a.csv", 3)]["merch"] == 'Shop "Best"' and got[("a.csv", 3)]["amount"] is None
    assert got[("b.csv", 2)]["jobs"] == "Chef, head" and got[("b.csv", 2)]["population_city"] == 1200


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_export_tables_match_brute_force(spark, data_root, folder):
    lines_df = spark.read.parquet(f"{data_root}/{folder}/export_lines.parquet")
    lines = [tuple(r) for r in lines_df.select("file_name", "line_number", "line").collect()]
    want_rows, want_bad = parse_exports(lines)
    parsed = parse_export_lines(lines_df)
    got = parsed.rows.toPandas()
    assert len(got) == len(want_rows)
    assert parsed.quarantine.count() == len(want_bad)
    got_keys = set(zip(got.file_name, got.line_number))
    assert got_keys == {(r["file_name"], r["line_number"]) for r in want_rows}


def test_load_appends_each_batch_once(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/export_lines.parquet")
    first = loads.load_exports(lines, scratch)
    again = loads.load_exports(lines, scratch)
    assert first.appended and not again.appended and first.rows_path == again.rows_path
    assert len(committed_batches(spark, scratch, loads.RAW_TABLE)) == 1
    n = spark.read.parquet(first.rows_path).count()
    assert loads.raw_row_count(spark, [], scratch) == n
    stored = spark.read.parquet(first.rows_path)
    assert stored.agg(F.count_distinct("file_name", "line_number")).first()[0] == n


def test_overlapping_and_grown_loads_add_only_new_lines(spark, scratch):
    lines = spark.createDataFrame(EDGE_LINES, LINE_SCHEMA)
    loads.load_exports(lines.filter("file_name = 'a.csv' and line_number <= 6"), scratch)
    loads.load_exports(lines.filter("file_name = 'a.csv'"), scratch)
    loads.load_exports(lines, scratch)
    want_rows, want_bad = parse_exports(EDGE_LINES)
    stored = [read_appended(spark, scratch, t).select("file_name", "line_number").collect() for t in (loads.RAW_TABLE, loads.QUARANTINE_TABLE)]
    assert sorted(map(tuple, stored[0])) == sorted((r["file_name"], r["line_number"]) for r in want_rows)
    assert sorted(map(tuple, stored[1])) == sorted(want_bad)


def test_stopped_load_is_completed_by_a_rerun(spark, scratch, monkeypatch):
    lines = spark.createDataFrame(EDGE_LINES, LINE_SCHEMA)

    def stop_before_quarantine(df, root, name, *args, **kwargs):
        if name == loads.QUARANTINE_TABLE:
            raise RuntimeError("stopped")
        return append_batch(df, root, name, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(loads, "append_batch", stop_before_quarantine)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.load_exports(lines, scratch)
    for _ in range(2):  # a further run changes nothing
        audit = {r.file_name: tuple(r)[1:] for r in loads.load_audit(lines, [], scratch).collect()}
        assert audit == {"a.csv": (3, 3, 4, 4), "b.csv": (1, 1, 1, 4)}
    assert read_appended(spark, scratch, loads.QUARANTINE_TABLE).count() == 5


def test_csv_files_read_like_lines(spark, scratch):
    import os

    from cardrisk.sources.exports import read_export_files, read_transaction_csv

    folder = f"{scratch}/exports"
    os.makedirs(folder)
    for name in ["a.csv", "b.csv"]:
        texts = [t for fn, _, t in sorted((x for x in EDGE_LINES if x[0] == name), key=lambda x: x[1])]
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(texts) + "\n")
    lines = read_export_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_number, r.line) for r in lines.collect())
    # The byte-order mark at the start of a file belongs to its encoding, not to its first line.
    assert got == sorted((name, n, text.removeprefix("\ufeff") if n == 1 else text) for name, n, text in EDGE_LINES)
    rows = read_transaction_csv(spark, folder)
    want_rows, _ = parse_exports(EDGE_LINES)
    assert rows.count() == len(want_rows)


def test_marts_only_refresh_reuses_staging(spark, data_root, scratch):
    from cardrisk.plans import jobs, refresh

    raw = jobs.raw(spark, f"{data_root}/sf0.001")
    first = refresh.full_refresh(spark, raw, scratch, layers=("staging",))
    assert list(first) == ["staging_transactions"]
    marts_only = refresh.full_refresh(spark, None, scratch, layers=("marts",))
    assert marts_only["staging_transactions"] == first["staging_transactions"] and len(marts_only) == 7
    refresh.register_views(spark, marts_only)
    assert spark.sql("SELECT count(*) FROM fraud_by_state").first()[0] > 0
