"""Tests for reading exports and publishing atomically."""

import os

import pytest

from holdfast.sources import files, scratch
from holdfast.sources.datasets import Dataset
from holdfast.sources.exports import read_csv, read_requests, write_csv
from holdfast.sources.tables import collect_at_most, create_small_dataframe
from holdfast.sources.upserts import UpsertTable, keep_latest_per_key
from holdfast.sources.warehouse import NotPublishedError
from tests.support import assert_same_rows, column, override_spark_conf


def test_csv_round_trip_preserves_quotes_commas_and_newlines(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        'say "hi", then go',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        " padded ",
        "back\\slash\\",
        '\\"',
        "#1",
        "é😀",
        None,
    ]
    schema = "row_id bigint, text string, amount double"
    df = create_small_dataframe(
        spark, [(index, text, index / 3) for index, text in enumerate(texts)], schema
    )
    write_csv(df, f"{tmp_path}/export.csv")
    assert_same_rows(read_csv(spark, f"{tmp_path}/export.csv", schema), df)


def test_missing_row_ids_are_generated_in_file_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("Extra,CustomerID,DaysLate\nx,007,3.0\n")
    (tmp_path / "2.csv").write_text("Extra,CustomerID,DaysLate\nx,008,soon\nx,009,\n")
    df = read_csv(
        spark, str(tmp_path), "row_id bigint, customer_id string, days_late int"
    )
    assert sorted(df.collect()) == [(1, "007", 3), (2, "008", None), (3, "009", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_unescaped_quotes_and_quoted_newlines_parse_in_file_larger_than_split_size(
    spark, tmp_path, line_end
):
    lines = [
        "row_id,left,middle,right",
        *(f'{line},5" disk,"a\nb",7" tab' for line in range(300)),
    ]
    (tmp_path / "large.csv").write_text(line_end.join(lines), newline="")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_csv(
            spark,
            str(tmp_path),
            "row_id bigint, left string, middle string, right string",
        ).collect()
    assert sorted(rows) == [(line, '5" disk', "a\nb", '7" tab') for line in range(300)]


def test_quoted_newline_in_crlf_file_is_normalised_to_lf(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'row_id,text\r\n1,"a\r\nb"\r\n2,c\r\n')
    assert column(
        read_csv(spark, str(tmp_path), "row_id bigint, text string"), "text"
    ) == ["a\nb", "c"]


def test_single_line_csv_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "line,text\n" + "".join(f'{line},"a, b"\n' for line in range(1, 301))
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        num_partitions = read_csv(
            spark, str(tmp_path), "line int", single_line=True
        ).rdd.getNumPartitions()
        rows = read_csv(
            spark,
            str(tmp_path),
            "row_id bigint, line int, text string",
            single_line=True,
        ).collect()
    assert num_partitions > 1 and sorted(rows) == [
        (line, line, "a, b") for line in range(1, 301)
    ]


def test_error_message_names_missing_file_or_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a\n1\n")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_csv(spark, f"{tmp_path}/absent.csv", "a int")
    with pytest.raises(ValueError, match="lacks the columns b"):
        read_csv(spark, f"{tmp_path}/short.csv", "a int, b int")


def test_request_features_accept_json_object_or_string(spark, tmp_path):
    (tmp_path / "requests.json").write_text(
        '{"request_id": 1, "features": {"a":1}}\n{"request_id": 2, "features": "{\\"a\\":1}"}\n'
    )
    assert (
        column(read_requests(spark, str(tmp_path)), "features", "request_id")
        == ['{"a":1}'] * 2
    )


def test_interrupted_publish_keeps_previous_release_current(spark, warehouse):
    with pytest.raises(NotPublishedError):
        warehouse.current("report")
    with warehouse.publish("report") as release:
        release.write_json("content", "first")
    with pytest.raises(InterruptedError), warehouse.publish("report") as release:
        release.write_json("content", "half done")
        raise InterruptedError
    assert warehouse.current("report").read_json("content") == "first"
    with warehouse.publish("report") as release:
        release.write_json("content", "second")
    assert warehouse.current("report").read_json("content") == "second"


def test_publish_fails_on_concurrent_write_conflict(warehouse):
    with pytest.raises(RuntimeError, match="Another job"), warehouse.publish(
        "registry"
    ) as stale_release:
        stale_release.write_json("content", "slow")
        with warehouse.publish("registry") as concurrent_release:
            concurrent_release.write_json("content", "quick")
    assert warehouse.current("registry").read_json("content") == "quick"


def test_part_names_support_special_characters(warehouse):
    names = ["../up", "_hidden", "a*{b}", "x:y/z"]
    for name in names:
        with warehouse.publish("log", name) as release:
            release.write_json("name", name)
    stored_parts = [
        (name, release.read_json("name"))
        for name, release in warehouse.parts("log").items()
    ]
    assert stored_parts == [(name, name) for name in names]
    assert os.listdir(warehouse.root) == ["log"]


def test_dataset_reads_highest_version_regardless_of_write_order(spark, warehouse):
    dataset = Dataset(warehouse, "numbers")
    dataset.save(spark.range(2), "20260102_000000")
    dataset.save(spark.range(1), "20260101_000000")
    dataset.save(spark.range(5), "20260101_000000")
    assert dataset.read().count() == 2
    assert column(dataset.ledger(), "row_count", "version") == [5, 2]
    dataset.save(spark.range(7))
    assert (len(dataset.versions()), dataset.read().count()) == (3, 7)


def test_upserts_replace_rows_without_rewriting_large_base_files(spark, warehouse):
    table = UpsertTable(warehouse, "t", keep_latest_per_key("id"))
    expected = dict.fromkeys(range(20_000), 0)
    table.upsert(spark.range(20_000).selectExpr("id", "0 AS turn"))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 6):
        table.upsert(
            spark.range(-batch_id, 6 - batch_id, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS turn"
            )
        )
        expected |= dict.fromkeys(range(-batch_id, 6 - batch_id), batch_id)
    current_files = set(table.read().inputFiles())
    assert dict(table.read().collect()) == expected
    assert base_files < current_files and len(current_files - base_files) < 5


def test_file_system_calls_per_upsert_stay_constant(spark, warehouse, monkeypatch):
    table = UpsertTable(warehouse, "t", keep_latest_per_key("id"), partition="id")
    original_locate = files._locate
    calls = []
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls[-1].append(args) or original_locate(*args)
    )
    for batch_id in range(20):
        calls.append([])
        table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1))
        input_files = table.read(lambda partition: partition == "1").inputFiles()
    assert len(calls[-1]) == len(calls[1]) and len(input_files) == 1
    assert column(table.read(), "id", "id") == list(range(20))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.staging(spark) as stage:
        staged_files = stage(spark.range(3)).inputFiles()
        assert all(files.exists(spark, path) for path in staged_files)
    assert (
        not any(files.exists(spark, path) for path in staged_files)
        and materialized_df.count() == 3
    )


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_at_most(spark.range(3), 2, "things")
