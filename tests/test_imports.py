"""Imports of delimited files and nested documents, with records that do not fit."""

from __future__ import annotations

import datetime

from quarry.sources.imports import import_order_documents, import_store_files

HEADER = "day,day_of_week,sales,customers,open,promo,state_holiday,school_holiday,loaded_at\n"
GOOD = "2021-01-02,6,12.340000000000001,,true,false,{},false,2021-01-03T04:05:06.000007\n"


def test_store_files_keep_every_value_and_set_bad_records_apart(spark, tmp_path):
    # Made-up deliveries: quotes, commas, line breaks, null against empty text, and records that don't fit.
    holidays = {"": None, '""': "", "0 ": "0 ", '"a, ""b""\r\nc"': 'a, "b"\r\nc', " x\\": " x\\", '"é"': "é"}
    bad = ["2021-01-02,six,1.0,,true,false,0,false,2021-01-03T04:05:06.000007\n", "2021-01-02,6,1.0\n", GOOD.format("0")[:-1] + ",extra\n"]
    (tmp_path / "in" / "store=-7").mkdir(parents=True)
    (tmp_path / "in" / "store=-7" / "a.csv").write_text(HEADER + "".join(GOOD.format(h) for h in holidays), newline="")
    (tmp_path / "in" / "store-12.csv").write_text(HEADER + GOOD.format("0") + "".join(bad), newline="")
    (tmp_path / "in" / "store-12-more.csv").write_text(HEADER + GOOD.format("1"), newline="")
    rows = import_store_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted((r.store_id, r.state_holiday) for r in rows if r.store_id == 12) == [(12, "0"), (12, "1")]
    assert {r.state_holiday for r in rows if r.store_id == -7} == set(holidays.values()) and len(rows) == 2 + len(holidays)
    assert {(r.sales, r.customers, r.loaded_at) for r in rows} == {(12.340000000000001, None, datetime.datetime(2021, 1, 3, 4, 5, 6, 7))}
    kept = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert len(kept) == 3 and all(r.file.endswith("store-12.csv") and r.record for r in kept)


def test_order_documents_are_flattened(spark, tmp_path):
    documents = ['{"o_orderkey": 1, "o_orderdate": "2020-01-02T00:00:00.000000", "o_totalprice": 5.5, "lines": ['
                 '{"l_quantity": 2.0, "l_discount": 0.5, "l_returnflag": "R"}, {"l_quantity": 3.0, "l_returnflag": "A"}, {"l_returnflag": "R"}]}',
                 '{"o_orderkey": 2}', '{"o_orderkey": 3, "lines": [{"l_discount": null}]}', '{"o_orderkey": "four"}', "not a document"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.json").write_text("\n".join(documents))
    rows = {r.o_orderkey: tuple(r[1:]) for r in import_order_documents(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert rows == {1: (datetime.datetime(2020, 1, 2), 5.5, 3, 5.0, 0.5, "A R"), 2: (None, None, 0, None, None, ""),
                    3: (None, None, 1, None, None, "")}
    assert {r.record for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == set(documents[3:])
