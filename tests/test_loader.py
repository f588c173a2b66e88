"""Test publishing CSV folders and the archive to topics and reading back. All data is synthetic."""

import csv
import io
import json
import random

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.rows import (
    fields_of,
    create_df,
    make_message,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)
from wardtally.functions.times import timestamp_literal
from wardtally.jobs.loader import load_csv_folder, republish_archive
from wardtally.operators.exports import explode_chunks
from wardtally.operators.long_exports import split_long_exports
from wardtally.sources.csv_files import CsvFolder
from wardtally.sources.topics import JsonLinesTopic, KafkaTopic, ParquetTopic, topic_at
from wardtally.streaming.consumer import Archiver

DIRTY_EXPORT = (
    "\ufeff Patient Id ,Patient Admin Date , Patient Age,Note,Patient Age\r\n"
    'c1,2020-01-01 08:00:00,1,"fell, then said ""fine""\nand left", 41 \r\n'
    "\r\n"
    "c2,,2\r\n"
    "c3,never,3,,55,surplus"
)


def read_json_lines(folder):
    text = "".join(path.read_text("utf-8") for path in folder.glob("part-*"))
    return [json.loads(line) for line in text.split("\n") if line]


@pytest.mark.parametrize("longest", [10_000, 50])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, longest):
    (tmp_path / "dirty.csv").write_bytes(DIRTY_EXPORT.encode())
    (tmp_path / "undated.CSV").write_text("Site,Patient Id\nZürich,c4\n", "utf-8")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not,an\nexport,at all\n")
    topic = JsonLinesTopic(str(tmp_path / "topic"))
    load_csv_folder(
        spark,
        str(tmp_path),
        topic,
        timestamp_literal(utc("2024-02-01 09:30:15.9")),
        longest,
    )

    def make_expected_record(patient_id, age, note):
        base_fields = {
            "Patient Id": patient_id,
            "Patient Admin Date": "2024-02-01 09:30:15",
        }
        return base_fields | {"Patient Age": age, "Note": note}

    assert sorted(
        read_json_lines(tmp_path / "topic"), key=lambda fields: fields["Patient Id"]
    ) == [
        make_expected_record("c1", "41", 'fell, then said "fine"\nand left'),
        make_expected_record("c2", "None", "None"),
        make_expected_record("c3", "55", ""),
        {"Site": "Zürich", "Patient Id": "c4"},
    ]


@pytest.mark.parametrize("piece_lines", [1, 4])
def test_file_split_across_tasks_yields_same_records(spark, tmp_path, piece_lines):
    # Random text with newlines inside quotes and deliberately malformed quoting.
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\n", "\n", "\r\n", "\ufeff"]
    expected = {}
    for file_no in range(20):
        text = f"\n{file_no}" + "".join(rng.choices(tokens, k=800)) + "\n"
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode("utf-8-sig"))
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected |= {
            (tuple(header), record_no): cells
            for record_no, cells in enumerate(records, 1)
        }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    lines_df = CsvFolder(session, str(tmp_path), longest=0).read()
    assert lines_df.select("file_id", "block").distinct().count() >= 60
    actual = collect_dicts(explode_chunks(split_long_exports(lines_df, piece_lines)))
    assert len(actual) == len(expected)
    assert {
        (tuple(row["header"]), row["record_no"]): row["cells"] for row in actual
    } == expected


@pytest.mark.parametrize(
    ("pattern", "left_out"),
    [("*.csv", ["_b.csv", "c.txt"]), ("*.{csv,txt}", ["_b.csv"])],
)
def test_each_file_is_loaded_or_reported_as_skipped(
    spark, tmp_path, caplog, pattern, left_out
):
    names = {"a.csv", "_b.csv", "c.txt"}
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    for name in names:
        (input_dir / name).write_text(f"File\n{name}\n")
    topic = JsonLinesTopic(str(tmp_path / "topic"))
    assert load_csv_folder(spark, str(input_dir), topic, pattern=pattern) == left_out
    assert {
        fields["File"] for fields in read_json_lines(tmp_path / "topic")
    } == names - set(left_out)
    assert caplog.text.count(", ".join(left_out)) == 1


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV input"):
        load_csv_folder(
            spark, str(tmp_path / "absent"), ParquetTopic(str(tmp_path / "topic"))
        )


def test_archive_replay_to_new_consumer_preserves_all_values(spark, tmp_path):
    rows = generate_edge_case_tables()["arrival_archive"]
    expected = {row["archive_id"]: fields_of(row) for row in rows}
    topic = JsonLinesTopic(str(tmp_path / "topic"))
    replayed = collect_dicts(
        republish_archive(create_df(spark, "arrival_archive", rows), topic)
    )
    assert {
        row["archive_id"]: json.loads(row["payload"]) for row in replayed
    } == expected
    assert all(
        row["field_count"] == len(expected[row["archive_id"]]) for row in replayed
    )

    def to_sorted_json(records):
        return sorted(json.dumps(fields, sort_keys=True) for fields in records)

    stored = collect_dicts(
        Archiver(spark, str(tmp_path / "consumer")).catch_up(topic.stream(spark))
    )
    decoded = [
        row | {"extra": [tuple(entry.values()) for entry in row["extra"]]}
        for row in stored
    ]
    assert to_sorted_json(read_json_lines(tmp_path / "topic")) == to_sorted_json(
        expected.values()
    )
    assert to_sorted_json(map(fields_of, decoded)) == to_sorted_json(expected.values())


def test_kafka_records_map_to_messages_with_distinct_ids(spark):
    timestamp = utc("2024-01-01")
    kafka_df = spark.createDataFrame(
        [(0, 7, timestamp, '{"Site": "é"}'.encode()), (1, 7, timestamp, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_tuples(KafkaTopic.incoming(kafka_df)) == [
        (7, 0, 7, timestamp, '{"Site": "é"}'),
        (2**48 + 7, 1, 7, timestamp, None),
    ]


def test_outgoing_kafka_records_have_no_key(spark):
    messages_df = create_df(
        spark, "arrival_messages", [make_message(1, utc("2024-01-01"), "{}")]
    )
    assert collect_dicts(
        KafkaTopic("broker:9092", "arrivals").outgoing(messages_df)
    ) == [{"value": "{}"}]


def test_uri_scheme_determines_topic_type():
    assert topic_at("kafka://one:9092,two:9092/in") == KafkaTopic(
        "one:9092,two:9092", "in"
    )
    assert topic_at("jsonl:hdfs:///topic") == JsonLinesTopic("hdfs:///topic")
    assert topic_at("hdfs:///topic") == ParquetTopic("hdfs:///topic")
