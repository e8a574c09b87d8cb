import json
from datetime import datetime, timedelta

from crashmart.plans import exchange, exchange_sql
from crashmart.sources.tables import read_input
from tests.builders import write_inputs
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def test_json_export_round_trips_every_row(spark, data_dir):
    exported_df = exchange.json_export(spark, data_dir)
    assert_same_rows(
        exported_df.drop("record"), run_sql(exchange_sql.EXPORTED_MEMBERS, data_dir)
    )
    records_by_id = {row.id: json.loads(row.record) for row in exported_df.collect()}
    for row in read_input(spark, data_dir, "typed_accidents").collect():
        epoch_millis = row.crash_date and (
            row.crash_date - datetime(1970, 1, 1)
        ) // timedelta(milliseconds=1)
        assert list(records_by_id[row.id].items()) == list(
            (row.asDict() | {"crash_date": epoch_millis}).items()
        )


def test_malformed_payloads_are_quarantined_with_their_ids(spark, tmp_path):
    # The last two payloads are intentionally malformed.
    payloads = [
        {"payload_id": n, "payload": text}
        for n, text in enumerate(["[{}]", "[]", "[{}, {", None])
    ]
    imported_df = exchange.json_import(
        spark, write_inputs(tmp_path, crash_json_payloads=payloads), str(tmp_path)
    )
    assert collect_sorted_rows(imported_df.select("payload_id", "record_no")) == [
        (0, 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (2, "[{}, {"),
        (3, None),
    ]
