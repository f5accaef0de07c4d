"""Tests for stored tables, CSV files, raw payload and log files, and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from friperie.landing.archive import PayloadArchive, read_payload_files
from friperie.landing.validation import validate_pages
from friperie.logs.responses import parse_logs, read_log_files
from friperie.operators.latest import keep_latest
from friperie.sources.csv_files import read_csv, write_csv
from friperie.sources.scratch import create_scratch_folder, get_scratch_root, staged
from friperie.sources.stored import AppendTable, KeyedTable, read_stored
from tests.support import NOON, make_items_payload, settings, table, values


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def test_append_is_idempotent_per_label(spark, output):
    append_table = AppendTable(spark, output)
    for label in ("a", "b", "a"):
        append_table.append(pairs(spark, (1, label)), label)
    assert values(AppendTable(spark, output).read()) == [(1, "a"), (1, "b")]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"])
    keyed_table.upsert(pairs(spark, (1, "old")))
    keyed_table.upsert(pairs(spark, (1, "half")), "update")
    next(Path(output).glob("*.update.*/_SUCCESS")).unlink()
    assert values(keyed_table.read()) == [(1, "old")]
    keyed_table.upsert(pairs(spark, (1, "new")), "update")
    assert values(keyed_table.read()) == [(1, "new")]


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "été [100%]"), ["key"], partition_by=["value"]
    )
    keyed_table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    keyed_table.upsert(pairs(spark))
    keyed_table.upsert(pairs(spark, (1, "e"), (None, "f")))
    assert values(keyed_table.read()) == [(None, "f"), (1, "e"), (2, "c")]


def test_compaction_preserves_rows_and_labels(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"], max_writes=3)
    for batch_id in [0, 1, 2, 3, 4, 0]:
        keyed_table.upsert(
            pairs(spark, (batch_id % 3, str(batch_id))), f"batch-{batch_id}"
        )
    assert values(keyed_table.read()) == [(0, "3"), (1, "4"), (2, "2")]
    assert len(keyed_table.writes()) - len(keyed_table.superseded_folders()) <= 3


def test_small_updates_are_compacted_without_rewriting_base_data(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"], max_writes=3)
    keyed_table.upsert(
        spark.range(50_000).selectExpr("int(id) as key", "md5(string(id)) as value")
    )
    for batch_id in range(5):
        keyed_table.merge(
            pairs(spark, (batch_id % 2, str(batch_id))).coalesce(1),
            shortest_then_highest,
        )
    assert values(keyed_table.read().where("key < 2")) == [(0, "4"), (1, "3")]
    assert keyed_table.read().count() == 50_000
    superseded = keyed_table.superseded_folders()
    assert superseded and keyed_table.writes()[0].folder not in superseded


def test_small_merge_skips_files_without_matching_keys(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"], part_by=col("key") % 40)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_table.upsert(
            spark.range(40_000).selectExpr("int(id) as key", "md5(string(id)) as value")
        )
    unmatched_files = [
        path
        for path in Path(output).glob("*/part-*")
        if 7 not in pq.read_table(path)["key"].to_pylist()
    ]
    assert len(unmatched_files) == 7
    # Deliberately corrupt the data in the unmatched files, leaving their footers intact.
    for path in unmatched_files:
        path.write_bytes(b"PAR1" + bytes(2_000) + path.read_bytes()[2_004:])
        path.with_name(f".{path.name}.crc").unlink()
    keyed_table.merge(pairs(spark, (7, "new")), shortest_then_highest)
    assert values(keyed_table.read(only=pairs(spark, (7, "")).select("key"))) == [
        (7, "new")
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        keyed_table.read().collect()


def test_deleted_keys_do_not_reappear_after_compaction(spark, output):
    keyed_table = KeyedTable(spark, output, ["key"], max_writes=3)
    keyed_table.upsert(
        spark.range(5_000).selectExpr("int(id) as key", "md5(string(id)) as value")
    )
    for key in (1, 2, 3):
        keyed_table.upsert(
            pairs(spark, (0, str(key))), cleared=pairs(spark, (0, ""), (key, ""))
        )
    assert values(read_stored(spark, output).where("key < 4")) == [(0, "3")]


def shortest_then_highest(rows):
    return keep_latest(rows, ["key"], [-length("value"), "value"])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, output):
    append_table = AppendTable(spark, output)
    append_table.append(pairs(spark, (1, "a")))
    append_table.append(spark.createDataFrame([(True, 2)], "flag boolean, key int"))
    assert values(append_table.read()) == [(1, "a", None), (2, None, True)]
    with pytest.raises(TypeError, match="key"):
        append_table.append(spark.createDataFrame([("3",)], "key string"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    folders = {create_scratch_folder(spark, "test") for _ in range(2)}
    assert len(folders) == 2
    assert all(folder.startswith(get_scratch_root(spark)) for folder in folders)


def test_staged_batch_is_removed_after_use(spark):
    with staged(spark.range(3), "batch") as staged_df:
        part_files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert values(staged_df, "id") == [0, 1, 2]
    assert part_files and not any(path.exists() for path in part_files)


def test_partitioned_write_creates_one_file_per_small_partition(spark, output):
    df = spark.range(0, 1_000, 1, 8).withColumn("day", col("id") % 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        AppendTable(spark, output, partition_by=["day"], cluster_by=["id"]).append(df)
    assert len(list(Path(output).rglob("part-*"))) == 3


def test_csv_round_trip_is_lossless(spark, output):
    texts = [
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "\n",
        "null",
        None,
    ]
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 1)
    texts.append("👗" * 50_000)
    rows = [(text, 2**63 - 1 - i, 0.1 + 0.2, timestamp) for i, text in enumerate(texts)]
    source_df = spark.createDataFrame(
        rows, "title string, id long, price double, at timestamp_ntz"
    )
    assert values(
        read_csv(spark, write_csv(source_df, output), source_df.schema)
    ) == values(source_df)


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    pd.DataFrame({"id": [1], "title": ["a"]}).to_csv(tmp_path / "7_1.csv")
    pd.read_csv(tmp_path / "7_1.csv").assign(id=2).to_csv(tmp_path / "7_2 + é.csv")
    pd.DataFrame({"title": ["c"], "other": [0], "id": [3]}).to_csv(
        tmp_path / "8.csv", index=False
    )
    loaded_df = read_csv(spark, str(tmp_path), "id long, title string, price double")
    assert values(loaded_df) == [(1, "a", None), (2, "a", None), (3, "c", None)]


def test_read_csv_handles_many_distinct_headers(spark, tmp_path):
    for key in range(1_100):
        content = f'"extra, {key}",title,id|x,"a\r\nb",{key}|'.replace(
            "|", "\r\n" if key % 2 else "\n"
        )
        (tmp_path / f"{key}.csv").write_bytes(content.encode())
    loaded_df = read_csv(spark, str(tmp_path), "id long, title string")
    assert values(loaded_df) == [(key, "a\r\nb") for key in range(1_100)]
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, f"{tmp_path}/[12].csv", "title long").collect()


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "rows [1].csv").write_bytes(
        'id,title\r\n1,"a\r\nb"\r\n2,é\r\n'.encode("utf-8-sig")
    )
    loaded_df = read_csv(spark, str(tmp_path), "id long, title string")
    assert values(loaded_df) == [(1, "a\r\nb"), (2, "é")]


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), "id long").collect()


def test_archiving_is_idempotent(spark, output):
    page_rows = [{"payload": "first"}, {"payload": "é\r\n"}, {"payload": None}]
    pages_df = table(
        spark, "catalog_pages", [*page_rows, {"brand_id": 11, "payload": ""}]
    )
    archive = PayloadArchive(spark, output)
    archive.add(pages_df)
    archive.add(pages_df)
    assert values(archive.read(), "payload") == ["", "é\r\n"]
    path = "1/10/20250303_120000_p1.json"
    assert values(archive.read(1, 10)) == [(path, 1, 10, 1, NOON, "é\r\n")]


def test_raw_payload_files_are_read_with_request_metadata(spark, tmp_path):
    folder = tmp_path / "7" / "10"
    folder.mkdir(parents=True)
    (folder / "20250303_120000_p2.json").write_bytes('{"é":\r\n1}'.encode())
    (folder / "notes.json").write_text("{}")
    expected = [("7/10/20250303_120000_p2.json", 7, 10, 2, NOON, '{"é":\r\n1}')]
    assert values(read_payload_files(spark, str(tmp_path))) == expected


def test_raw_log_files_are_parsed(spark, tmp_path):
    # Synthetic response log.
    text = "note\nURL: /a\nMETHOD: GET\nREQ_HEADERS: {}\nRESP_HEADERS: {}\nSTATUS: 403\n\nURL: /b\n"
    (tmp_path / "api_403_60.log").write_text(text)
    parsed_df = parse_logs(read_log_files(spark, str(tmp_path)))
    assert values(parsed_df, "prefix", "status", "url", "body") == [
        ("api", 403, "/a", "URL: /b\n")
    ]


def test_invalid_payloads_are_quarantined_in_full(spark, output):
    # Deliberately truncated response.
    truncated = make_items_payload(*range(100))[:-1]
    page_rows = [
        {"payload": text}
        for text in (make_items_payload(1), make_items_payload(), truncated, "{}")
    ]
    validate_pages({"catalog": table(spark, "catalog_pages", page_rows)}, output)
    quarantine_df = spark.read.parquet(output).where(col("destination") == "quarantine")
    assert values(quarantine_df, "verdict", "payload") == [
        ("corrupt", truncated),
        ("no_items", "{}"),
    ]
