from datetime import datetime

from shelfproof.cli import main
from shelfproof.queries import discover_queries
from tests.support import (
    ConsortiumBuilder,
    assert_rows_equal,
    assert_matches_duckdb,
    expected,
)


def test_end_to_end_from_snapshot_to_site(spark, tmp_path, capsys):
    builder = ConsortiumBuilder()
    submitted_id, imported_id, remaining_id = (builder.copy("MUSIC") for _ in range(3))
    builder.rows["submissions"] = [
        (1, datetime(2026, 1, 1), "music_mismatch", "10", [str(submitted_id)])
    ]
    source = builder.write(tmp_path / "source")
    ignore_arg = f"--ignore={tmp_path}/ignore"
    (tmp_path / "scripts").mkdir()
    (tmp_path / "scripts" / "a.sql").write_text(
        f"INSERT INTO t VALUES ('tunes',10,{imported_id});"
    )

    main(["snapshot", f"--catalog={source}", f"--snapshots={tmp_path}/snapshots"])
    snapshot = capsys.readouterr().out.strip()
    main(["ingest", f"--submissions={source}/submissions.parquet", ignore_arg])
    rename_args = ["--rename", "tunes", "music_mismatch"]
    main(["import-scripts", f"--scripts={tmp_path}/scripts", ignore_arg, *rename_args])
    (tmp_path / "settings").write_text(f"{ignore_arg}\n--copy-url=staff.example/item/")
    main(
        [
            "audit",
            f"--catalog={snapshot}",
            f"--output={tmp_path}/out",
            f"@{tmp_path}/settings",
        ]
    )

    assert "music_mismatch" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/findings").select("copy_id"),
        [(remaining_id,)],
    )
    page = (tmp_path / "out" / "site" / "NORTH" / "music_mismatch.html").read_text()
    assert f"https://NORTH.staff.example/item/{remaining_id}" in page


def test_queries_are_listed_and_run_by_name(spark, tangled, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
    main(
        [
            "query",
            "marc_fixed_fields",
            f"--tables={tangled}",
            f"--result={tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 121


def test_streaming_job_processes_available_data_and_stops(spark, tangled, tmp_path):
    feed_arg = f"--copy-edits={tangled}/copy_edits*"
    result_path = f"{tmp_path}/result"
    main(
        [
            "follow",
            "copy-states",
            feed_arg,
            f"--state={tmp_path}/state",
            f"--result={result_path}",
        ]
    )
    assert_matches_duckdb(
        spark.read.parquet(result_path), expected(tangled, "copy_state_stream")
    )
