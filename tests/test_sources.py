"""Test file formats and folder operations. All malformed inputs below are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from portolan.functions.stamps import format_log_timestamp, parse_timestamp_hour
from portolan.sources import folders, lines, scratch
from portolan.sources.payloads import explode_records, count_payload_records
from portolan.sources.records import FIELDS
from portolan.sources.tsv import tsv_reader, tsv_writer
from tests.helpers import collect_sorted_rows, table, make_trade_line

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "NULL",
    "NA",
    "#tag",
    'a "quote"',
    '"',
    '""',
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "Côte d’Or ≤ 5 µm",
    "007",
]


def test_tsv_round_trip_preserves_values(spark, folder):
    schema = "first string, number double, last string"
    df = table(spark, schema, [(text, 0.1 + 0.2, text) for text in EDGE_CASE_TEXTS])
    tsv_writer(df).save(f"{folder.path}/text")
    assert collect_sorted_rows(
        tsv_reader(spark, schema).load(f"{folder.path}/text")
    ) == collect_sorted_rows(df)


def test_only_well_formed_payloads_with_an_object_array_yield_records(spark):
    valid_payload = '{"note": {"dataset": 1}, "dataset": [{"yr": 2001}, {}]}'
    # These malformed payloads are synthetic test data.
    invalid_payloads = [
        None,
        "",
        "Come back later.",
        "<html></html>",
        "null",
        "{}",
        '{"dataset": null}',
        '{"dataset": []}',
        '{"dataset": {"yr": 1}}',
        '{"dataset": "[{}]"}',
        '{"dataset": [{}, 1]}',
        '{"dataset": [{}, null]}',
        '{"dataset": [[{}]]}',
        '{"dataset": [{"yr": 1}, {"yr": 2',
        '{"dataset": [{"yr": 1}]',
        '{"dataset": [{"yr": oops}, {}]}',
        "{'dataset': [{}]}",
        valid_payload + " junk",
        valid_payload + valid_payload,
        f"{valid_payload},{valid_payload}",
        f"[{valid_payload}]",
    ]
    payloads_df = table(
        spark,
        "payload string",
        [(text,) for text in [valid_payload, *invalid_payloads]],
    )
    counts_df = payloads_df.withColumn("records", count_payload_records("payload"))
    assert collect_sorted_rows(counts_df.filter("records IS DISTINCT FROM 0")) == [
        (valid_payload, 2)
    ]
    assert collect_sorted_rows(explode_records(payloads_df), "record_no", "yr") == [
        (0, 2001),
        (1, None),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [7, "7", 7.5, 2**40, 10**30, True, [7], {"yr": 7}, None]
    dataset = [{"yr": value, "cmdCode": "01é", "TradeValue": value} for value in values]
    records_df = explode_records(
        table(spark, "payload string", [(json.dumps({"dataset": dataset}),)])
    )
    assert collect_sorted_rows(
        records_df, "record_no", "yr", "cmd_code", "trade_value"
    ) == [
        (n, {0: 7}.get(n), "01é", {0: 7, 3: 2**40}.get(n)) for n in range(len(values))
    ]


def test_parse_lines_assigns_first_matching_status(spark):
    header = "\t".join(field.source_name for field in FIELDS)
    # These malformed lines are synthetic test data.
    cases = {
        "": "blank",
        "\t\t\r": "blank",
        header: "header",
        "AltQuantity": "header",
        make_trade_line(yr=2014)[1:]: "bad_width",
        make_trade_line(yr=2014) * 2: "bad_width",
        make_trade_line(trade_value="12,400"): "bad_number",
        make_trade_line(yr="2014.5"): "bad_number",
        make_trade_line(yr=" 2014"): "bad_number",
        make_trade_line(yr=2**31): "bad_number",
        make_trade_line(yr="2014\r\r"): "bad_number",
        make_trade_line(yr="2014.0\r", net_weight="n/a"): "ok",
    }
    parsed_df = lines.parse_lines(
        table(spark, "line_text string", [(text,) for text in cases])
    )
    assert dict(collect_sorted_rows(parsed_df, "line_text", "status")) == cases
    assert collect_sorted_rows(parsed_df.filter("yr IS NOT NULL"), "status", "yr") == [
        ("ok", 2014)
    ]


def test_text_fields_are_unquoted_and_otherwise_unchanged(spark):
    line = make_trade_line(
        cmd_desc='"a ""b"""',
        rt_iso="NA",
        rt_title=' x"',
        pt_title='"',
        cmd_code="0101",
        trade_value="-5.0",
    )
    row = lines.parse_lines(table(spark, "line_text string", [(line,)])).first()
    assert (row.cmd_desc, row.rt_iso, row.rt_title, row.pt_title) == (
        'a "b"',
        "NA",
        ' x"',
        '"',
    )
    assert (row.cmd_code, row.trade_value, row.pt_iso) == ("0101", -5, None)


def _read_ordered_lines(folder) -> list[tuple]:
    lines_df = lines.with_line_position(lines.read_landing_folder(folder))
    return [
        (r.file_name, r.line_text)
        for r in lines_df.orderBy("file_name", "position").collect()
    ]


def test_plain_files_preserve_names_and_line_order_across_splits(folder, setting):
    name = "annual d'Or (x), 5%+ é.tsv"
    texts = [f"line {n}\r" for n in range(300)]
    Path(folder.path, name).write_bytes("\n".join(texts).encode())
    Path(folder.path, "._hidden.tsv").write_text("skipped")
    setting("spark.sql.files.maxPartitionBytes", 500)
    assert _read_ordered_lines(folder) == [(name, text) for text in texts]


def test_archived_lines_are_restored_in_order(spark, folder):
    rows = [
        (n, "hot (a), b.tsv" if n % 5 else "cold.tsv", f"line {n}") for n in range(200)
    ]
    lines.write_landing_folder(
        table(spark, "landed_lines", rows[::-1]), folder / "landing"
    )
    expected = [(name, text) for _, name, text in sorted(rows, key=lambda row: row[1])]
    assert _read_ordered_lines(folder / "landing") == expected


def test_timestamps_are_independent_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    time_in_dst_gap = datetime(2017, 3, 12, 2, 5, 9, 123)
    timestamps_df = table(
        spark, "at timestamp_ntz", [(time_in_dst_gap,), (datetime(2017, 3, 1),)]
    )
    formatted_df = timestamps_df.select(format_log_timestamp("at").alias("stamp"))
    assert collect_sorted_rows(
        formatted_df.withColumn("hour", parse_timestamp_hour("stamp"))
    ) == [
        ("Sun Mar 12 02:05:09 2017", datetime(2017, 3, 12, 2)),
        ("Wed Mar  1 00:00:00 2017", datetime(2017, 3, 1)),
    ]
    invalid = [
        None,
        "Thu Feb 23 09",
        "Thu Feb 30 09:00:00 2017",
        "Wed Mar  1 24:00:00 2017",
    ]
    hours_df = table(spark, "stamp string", [(text,) for text in invalid]).select(
        parse_timestamp_hour("stamp")
    )
    assert collect_sorted_rows(hours_df) == [(None,)] * 4


@contextmanager
def stopped_after(moves: int):
    """Allow `moves` file or folder moves, then fail the next and expect the block to raise."""
    original_move = folders.Folder.move_child
    allowed_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders.Folder, "move_child", move_or_fail)
        yield


@pytest.mark.parametrize("moves", range(4))
def test_replacement_interrupted_between_moves_is_atomic_and_recoverable(folder, moves):
    for name in "abc":
        (folder / name).touch("old")
    with stopped_after(moves), folders.replacing(folder, ["a", "b"]) as staged:
        (staged / "a").touch("new")
    expected = {"a": ["new"], "b": [], "c": ["old"]}
    parents = folders.resolve_current_children(folder)
    assert {
        name: (parent / name).names() for name, parent in parents.items()
    } == expected
    folders.commit_staged_children(folder)
    assert {name: (folder / name).names() for name in folder.names()} == expected


def test_overwrite_deletes_only_files_listed_in_manifest(folder):
    def list_file_names() -> set[str]:
        return {
            path.name for path in Path(folder.path).rglob("[!.]*") if path.is_file()
        }

    (folder / "out").touch("of-an-earlier-run")
    for name in ("first", "second"):
        with folders.overwriting(folder, "out") as staged:
            staged.touch(name)
        (folder / "out").touch(f"left-beside-the-{name}")
    untracked_files = {
        "of-an-earlier-run",
        "left-beside-the-first",
        "left-beside-the-second",
    }
    assert list_file_names() == {"second", "_FILES", *untracked_files}
    assert folders.read_manifest_paths(folder, "out") == [f"{folder.path}/out/second"]


def test_incomplete_batch_or_replacement_is_ignored(folder):
    (folder / "part").touch("old")
    with pytest.raises(OSError), folders.replacing(folder, ["part"]) as staged:
        (staged / "part").touch("new")
        raise OSError("stopped")
    folders.commit_staged_children(folder)
    assert (folder / "part").names() == ["old"]
    assert folders.list_complete_batches(folder / "_staged") == []


def test_scratch_tables_are_written_under_session_shared_root(spark):
    files = scratch.materialize(spark.range(5)).inputFiles()
    root = urlparse(scratch.get_shared_root(spark)).path
    assert files and all(urlparse(path).path.startswith(root) for path in files)


def test_run_step_releases_intermediate_tables_but_keeps_input_and_result(spark):
    def step():
        intermediate_dfs.append(scratch.run_step(lambda: input_df.filter("id > 0")))
        intermediate_dfs.append(
            scratch.materialize(intermediate_dfs[0].filter("id > 1"))
        )
        return intermediate_dfs[1].filter("id > 2")

    def files_exist(df) -> bool:
        return all(Path(urlparse(path).path).exists() for path in df.inputFiles())

    input_df = scratch.materialize(spark.range(5))
    intermediate_dfs = []
    result_df = scratch.run_step(step)
    assert collect_sorted_rows(result_df) == [(3,), (4,)]
    assert list(map(files_exist, [input_df, *intermediate_dfs])) == [True, False, False]
    scratch.release_tables(input_df, result_df.select("id"))
    assert not files_exist(input_df) and files_exist(result_df)


def test_shared_root_never_falls_back_to_local_folder_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {scratch.CHECKPOINT_SETTING: "hdfs:///shared"}
    configured_session = SimpleNamespace(conf=conf, sparkContext=cluster_context)
    assert scratch.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
