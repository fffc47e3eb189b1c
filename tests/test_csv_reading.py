"""CSV files are split where their content allows it, and columns go by each file's header."""

import datetime as dt

from txnrisk.schema import SOURCE_COLUMNS
from txnrisk.sources import catalog
from txnrisk.sources.catalog import discover_csv_table
from txnrisk.sources.raw import read_raw_csv


def test_plain_files_are_split_and_quoted_line_breaks_survive(spark, tmp_path):
    def line(n, merchant):
        return ",".join([f"t{n}", "u", "2024-01-01 00:00:00", "1", merchant, *"abcde"])

    names = ",".join(SOURCE_COLUMNS)
    (tmp_path / "plain.csv").write_text("\n".join([names, *(line(n, '"a ""b"", c"') for n in range(20_000))]))
    (tmp_path / "windows.csv").write_bytes("\r\n".join([names, line("w", "shop"), ""]).encode())
    wide = ",".join(f"x{i}" for i in range(50))
    (tmp_path / "broken.csv").write_text(f"{wide},{names},source_file\n{wide},{line('b', chr(34) + 'two' + chr(10) + 'lines' + chr(34))},from\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows = read_raw_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 8
        found = {r.transaction_id: r for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 20_002 and found["t7"].merchant == 'a "b", c'
    assert (found["tb"].merchant, found["tb"].source_file, found["tb"].fraud_reason) == ("two\nlines", "from", "e")
    assert found["tw"].fraud_reason == "e" and found["tw"].source_file.endswith("windows.csv")


def test_types_are_found_by_header_name_over_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,amount,at,note,none\n1,2,2024-01-01 10:00:00,5,\n")
    (tmp_path / "b.csv").write_text('note,id,amount\n"x\ny",3000000000,2.5\n')
    table = discover_csv_table(spark, str(tmp_path), "found_by_name")
    types = {"id": "bigint", "amount": "double", "at": "timestamp", "note": "string", "none": "string"}
    assert dict(table.dtypes) == types
    rows = sorted(map(tuple, table.select("id", "amount", "at", "note").collect()))
    assert rows == [(1, 2.0, dt.datetime(2024, 1, 1, 10), "5"), (3_000_000_000, 2.5, None, "x\ny")]


def test_first_rows_rule_types_out_and_later_rows_still_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "FIRST_ROWS", 10)
    lines = [f"{n},1f{n}-a,{n},," for n in range(50)]
    lines[25:25] = ["3000000000,b,x,2.5,", ",c,,,"]
    (tmp_path / "a.csv").write_text("\n".join(["id,code,mixed,late,none", *lines]))
    tried = []
    fit = catalog._types_that_fit
    monkeypatch.setattr(catalog, "_types_that_fit", lambda values, types: tried.append(types) or fit(values, types))
    table = discover_csv_table(spark, str(tmp_path), "found_step_by_step")
    assert dict(table.dtypes) == {"id": "bigint", "code": "string", "mixed": "string", "late": "double", "none": "string"}
    assert tried[1]["c1"] == [] and "double" in tried[1]["c2"] and table.count() == 52
