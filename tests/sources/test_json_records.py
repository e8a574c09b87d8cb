import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from crashmart.operators.columns import create_small_dataframe
from crashmart.sources import json_records
from tests.builders import DST_GAP_TIME
from tests.comparison import (
    JOB_FAILURE_EXCEPTIONS,
    assert_same_rows,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(
        "at TIMESTAMP_NTZ, label STRING, units BIGINT, cost DOUBLE"
    )


def make_payloads_df(spark, payloads):
    return create_small_dataframe(
        spark, enumerate(payloads), "payload_id BIGINT, payload STRING"
    )


def test_export_preserves_values_types_and_nulls(spark, tmp_path, schema):
    rows = [
        (DST_GAP_TIME, ' "é🚗"\n\\', 2**63 - 1, 950.5),
        (datetime(1960, 1, 1), "", 0, 1e21),
        (None,) * 4,
    ]
    source_df = create_small_dataframe(spark, rows, schema)
    for _ in range(2):
        json_records.write_records(source_df, str(tmp_path))
    written_records = [
        json.loads(line)
        for line in collect_sorted_values(spark.read.text(str(tmp_path)), "value")
    ]
    assert [list(record) for record in written_records] == [schema.names] * 3
    assert_same_rows(json_records.read_records(spark, str(tmp_path), schema), source_df)


def test_reads_json_array_files_and_enforces_schema(spark, tmp_path, schema):
    (tmp_path / "sound.json").write_text('[{"at": 0},\n {"units": 2}]')
    (tmp_path / "wrong.json").write_text('[{"units": "two"}]')
    valid_df = json_records.read_records(
        spark, str(tmp_path / "sound.json"), schema, arrays=True
    )
    assert collect_sorted_rows(valid_df) == [
        (None, None, 2, None),
        (datetime(1970, 1, 1), None, None, None),
    ]
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        json_records.read_records(
            spark, str(tmp_path / "wrong.json"), schema, arrays=True
        ).collect()


def test_field_type_mismatch_nulls_only_that_column(spark, schema):
    records = [
        '{"units": 1.0, "label": "\\u00e9 ", "unknown": [{"a": 1, "a": 2}], "at": -1000, "cost": 2}',
        '{"units": 1.5, "label": 7, "at": "0", "cost": "2"}',
        '{"units": "1", "label": {"a": "b"}, "at": true, "LABEL": "x"}',
        '{"units": 1e2, "label": null, "at": 1e30}',
        '{"units": {"a": 1, "a": 2}, "label": "kept"}',
        '{"units": 9223372036854775808, "label": "null"}',
    ]
    exploded_df = json_records.explode_payloads(
        make_payloads_df(spark, [f"[{','.join(records)}]"]), schema
    )
    assert [row[1:] for row in collect_sorted_rows(exploded_df)] == [
        (1, datetime(1969, 12, 31, 23, 59, 59), "é ", 1, 2.0),
        (2, None, None, None, None),
        (3, None, None, None, None),
        (4, None, None, 100, None),
        (5, None, "kept", None, None),
        (6, None, "null", None, None),
    ]


def test_malformed_payload_yields_no_records(spark, schema):
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "{}",
        '[{}, {"units"',
        "[{}",
        "[{}] []",
        "[{}],[{}]",
        "[{}, 1]",
        "[{}, null]",
    ]
    malformed += [
        "[[{}]]",
        '[""]',
        "[{'units': 1}]",
        '[{"units": NaN}]',
        "[{},]",
        '[{"units":1}],[]]',
        "[{}],[{}]]",
    ]
    payloads_df = make_payloads_df(spark, [*malformed, "[]", " [{}]\n"])
    assert collect_sorted_values(
        json_records.get_malformed_payloads(payloads_df), "payload_id"
    ) == list(range(len(malformed)))
    assert collect_sorted_values(
        json_records.explode_payloads(payloads_df, schema), "payload_id"
    ) == [len(malformed) + 1]
