"""Ledgers read from CSV files."""

from __future__ import annotations

from fraudscope.plans.history_jobs import csv_ingest
from fraudscope.sources import schemas
from fraudscope.sources.ledger import read_csv_table


def test_fields_keep_their_values(spark, tmp_path):
    """The rows are made up for the test: columns out of order, odd account names, a repeated row and an unusable one."""
    head = ("fraud_flag,id,period,operation,amount,origin_account,origin_balance_before,origin_balance_after,"
            "destination_account,destination_balance_before,destination_balance_after\n")
    first = '1,9223372036854775807,3, OP_03 ,0.1,"a ""b"", \\c\r\nd",,-0.5," Né ",1e9,2.5\n'
    (tmp_path / "train.csv").write_bytes((head + first + first + '0,2,3,op_03,1,"",1,1,NA,1,1\n' + "0,3,3,op_03,1,,1,1,null,1,1\n").encode())
    columns = schemas.LEDGER_COLUMNS
    (tmp_path / "test.csv").write_text(",".join(columns) + "\n" + "7" + "," * (len(columns) - 1) + "\n")
    (tmp_path / "ids.csv").write_text("target,id\n,7\n")
    rows = csv_ingest(spark, *(str(tmp_path / name) for name in ("train.csv", "test.csv", "ids.csv")), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == [
        (2, 3, "op_03", 1.0, "", 1.0, 1.0, "NA", 1.0, 1.0, 0),
        (9223372036854775807, 3, "op_03", 0.1, 'a "b", \\c\r\nd', None, -0.5, " Né ", 1e9, 2.5, 1)]
    lost = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert [(row.id, row.destination_account, row.reason) for row in lost] == [(3, "null", "missing_origin_account")]
    assert read_csv_table(spark, str(tmp_path / "ids.csv"), schemas.SCORES).collect() == [(7, None)]
