import math
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from wearline.sources import store as store_module
from wearline.sources.store import Store
from wearline.sources.tables import create_small_dataframe


def create_machine_agent_df(spark, *rows):
    return create_small_dataframe(spark, rows, "machine bigint, agent string")


def read_sorted_rows(spark, store_dir, name="table"):
    return sorted(map(tuple, Store(spark, str(store_dir)).read(name).collect()))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    rows = [
        ("Arrêt/veille", ' a;"b\\ ', math.inf, timestamp),
        ("", "#x\ry", -math.inf, None),
        ("007", None, 0.1 + 0.2, timestamp),
        ("a+b c*%", "NaN", None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "agent string, text string, value double, read_at timestamp_ntz"
    )
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.replace("table", df, file_format, ["agent"])
        commit.replace("empty", df.filter("false"), file_format, ["agent"])
    assert_same_rows(Store(spark, str(tmp_path)).read("table"), df, atol=0, rtol=0)
    assert read_sorted_rows(spark, tmp_path, "empty") == []


def test_rerun_replaces_table_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    store = Store(spark, str(tmp_path))
    for machine in range(3):
        with store.commit() as commit:
            commit.replace("table", create_machine_agent_df(spark, (machine, "Master")))
    assert read_sorted_rows(spark, tmp_path) == [(2, "Master")]
    assert len(store.superseded()) == 2 and not set(store.superseded()) & set(
        store.locations("table")
    )
    assert (
        all(Path(directory).is_dir() for directory in store.superseded())
        and (tmp_path / "notes.txt").exists()
    )


def test_aborted_commit_leaves_table_unchanged(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.append("table", create_machine_agent_df(spark, (1, "old")))
    with pytest.raises(RuntimeError), Store(spark, str(tmp_path)).commit() as commit:
        commit.append("table", create_machine_agent_df(spark, (2, "lost")))
        raise RuntimeError("stopped")
    assert read_sorted_rows(spark, tmp_path) == [(1, "old")]
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.append("table", create_machine_agent_df(spark, (2, "new")))
    assert read_sorted_rows(spark, tmp_path) == [(1, "old"), (2, "new")]


def test_manifest_size_is_bounded_across_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LISTED_VERSIONS", 2)
    store = Store(spark, str(tmp_path))
    for i in range(7):
        with store.commit() as commit:
            commit.revise(
                "table",
                create_machine_agent_df(spark, (i % 5, f"take {i}")),
                keys=["machine"],
            )
    assert read_sorted_rows(spark, tmp_path) == sorted(
        (i % 5, f"take {i}") for i in range(2, 7)
    )
    sizes = [
        path.stat().st_size for path in sorted((tmp_path / "_commits").glob("*.json"))
    ]
    assert (
        max(sizes) == sizes[1]
        and len(store.locations("table")) == 7
        and not store.superseded()
    )


def test_discard_rewrites_only_directories_with_matching_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        for rows in ([(1, "a")], [(2, "b"), (3, "c")], [(2, "d")]):
            commit.append(
                "table", create_machine_agent_df(spark, *rows), "csv", ["agent"]
            )
    first_dir = store.locations("table")[0]
    with store.commit() as commit:
        commit.discard(
            "table", create_machine_agent_df(spark, (2, "")).select("machine")
        )
    assert read_sorted_rows(spark, tmp_path) == [(1, "a"), (3, "c")]
    assert store.locations("table")[:-1] == [first_dir]


def test_upsert_replaces_all_rows_for_key_and_bounds_directory_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    changes = [
        [(1, "Master"), (1, "Motors"), (2, "Master")],
        [(1, "Master")],
        [(3, "Master")],
        [(3, "Motors")],
    ]
    for rows in changes:
        with store.commit() as commit:
            commit.upsert("table", create_machine_agent_df(spark, *rows), ["machine"])
        assert len(store.locations("table")) < 3
    assert read_sorted_rows(spark, tmp_path) == [
        (1, "Master"),
        (2, "Master"),
        (3, "Motors"),
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    with first.commit():
        pass
    with pytest.raises(FileExistsError), second.commit():
        pass
    with pytest.raises(FileNotFoundError, match="No table 'table'"):
        first.read("table")
