"""End-to-end CLI tests, from raw exports to lookups in the keyed table."""

import io
import json
import shlex

import pytest

from offblock.cli import batch, main, streams
from offblock.sources.catalog import table_path
from tests.building import read_output_lines, read_table, write_lines


@pytest.mark.parametrize(
    "command", [command.name for command in (*batch.commands, *streams.commands)]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"offblock {command}" in capsys.readouterr().out


def test_all_commands_end_to_end(spark, tiny_dir, tmp_path, capsys):
    invoked_commands = set()

    def run(line):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(line)]
        invoked_commands.add(argv[0])
        main(argv)
        return capsys.readouterr().out

    def run_json(line):
        return [
            json.loads(output_line)
            for output_line in run(f"{line} --json").splitlines()
        ]

    write_lines(
        tmp_path / "csv/all.csv",
        [row["line_text"] for row in read_table(tiny_dir, "ontime_lines")],
    )
    run("load @csv @archive")
    run("quarantine @csv @rejects")
    run("clean @csv @clean --carriers AA,UA,DL")
    run("key @clean @flights")
    run("prepare @archive @all")
    run("sample @all @sample")
    keys = {json.loads(line)["_id"] for line in read_output_lines(tmp_path / "flights")}
    assert {key[:2] for key in keys} == {"AA", "UA", "DL"}
    assert "avgdelay" in run("explore @flights --report weekday-means")
    assert {tuple(row) for row in run_json("explore @flights --by route")} == {
        ("origin", "dest", "delayed", "n")
    }

    run("train-from-csv @csv @work @model --depths 2 --folds 2")
    assert "countp" in run("train @all @flights @model --depths 2,3")
    assert len(run_json("describe-model @model --importances")) == 9
    run("score-archive @model @archive @predicted")

    run("publish @raw @flights")
    run("publish @raw @flights")
    run("drop-resends @raw @distinct @jobs/resends --catch-up --max-files 1")
    run("screen @distinct @all @sound @jobs/screen --catch-up")
    run("add-history @sound @archive @enriched @jobs/history --catch-up")
    run("score @model @enriched @scored @jobs/flow/scoring --catch-up")
    run("store @scored @table @jobs/flow/storing --catch-up")
    run("serve @model @enriched @scored @table @jobs/flow --catch-up")
    assert len(run_json("snapshot @scored --decode scored")) == len(
        run_json("snapshot @sound")
    )
    dead_letter_keys = {
        json.loads(row["payload"])["_id"]
        for row in run_json("show dead-letters @jobs/screen")
    }
    (metrics,) = run_json("report @table --report confusion")
    assert metrics["total"] == len(keys - dead_letter_keys)
    assert (
        sum(row["countp"] for row in run_json("report @table --by hour"))
        == metrics["total"]
    )

    run("monitor confusion @scored @jobs/confusion --catch-up")
    assert (
        sum(row["n_flights"] for row in run_json("show confusion @jobs/confusion"))
        == metrics["total"]
    )
    run("monitor reports @scored @jobs/reports --catch-up")
    assert (
        len(
            {
                row["batch_start"]
                for row in run_json("show reports @jobs/reports --latest")
            }
        )
        == 1
    )
    assert run_json("show reports @jobs/reports --since 2020-01-01")
    assert not run_json("show reports @jobs/reports --until 2020-01-01")
    run("watch-exports @csv @current @jobs/watch --catch-up --carriers AA,UA,DL")
    assert {row["_id"] for row in run_json("show flights @current")} == keys

    assert {row["action"] for row in run_json("merge @scored @table @skipped")} == {
        "unchanged"
    }
    assert run_json("backfill @table @archive") == []
    assert {row["rescored"] for row in run_json("rescore @model @table @archive")} == {
        True
    }
    assert "not_stored" in {
        row["problem"] for row in run_json("reconcile @table @archive")
    }
    model_comparison = run_json("promote @all @sound @model @model --depths 2")
    assert {row["model"] for row in model_comparison} == {"serving", "candidate"}
    assert (
        run("export-model @model @portable").strip() == f"{tmp_path}/portable/v00000001"
    )
    assert "v00000001" in run("compact @table")
    run("cluster @table @by_origin")
    run("export @table @exported")
    atl_lines = [
        line
        for line in read_output_lines(tmp_path / "exported")
        if '"origin":"ATL"' in line
    ]
    assert (
        len(run_json("lookup @table from ATL"))
        == len(run_json("lookup @by_origin from ATL"))
        == len(atl_lines)
    )
    sql_rows = run_json(
        """sql "SELECT count(*) FROM predictions WHERE origin = 'ATL'" --predictions @table"""
    )
    assert sql_rows == [{"count(1)": len(atl_lines)}]
    run(f"query distinct_origins {tiny_dir} --save @origins")
    assert spark.read.parquet(str(tmp_path / "origins")).columns == ["origin"]
    assert invoked_commands == {
        command.name for command in (*batch.commands, *streams.commands)
    }


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("report @missing", "does not exist"),
        ("describe-model @", "nothing has been saved"),
        ("load @ @", "exists"),
    ],
)
def test_user_error_exits_with_message(spark, tmp_path, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.mark.parametrize(("n_rows", "announced"), [(3, False), (4, True)])
def test_warns_when_output_is_truncated(spark, capsys, n_rows, announced):
    main(["sql", f"SELECT * FROM range({n_rows})", "--json", "--rows", "3"])
    captured = capsys.readouterr()
    assert (
        len(captured.out.splitlines()) == 3
        and ("only showing the first 3 rows" in captured.err) == announced
    )


def test_sql_session_caches_views_and_continues_after_syntax_error(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("SELEC 1\n\nSELECT count(*) AS n FROM flights\n")
    )
    main(["sql", "--flights", table_path(tiny_dir, "train_flights"), "--json"])
    captured = capsys.readouterr()
    assert "SELEC" in captured.err and json.loads(captured.out) == {
        "n": len(read_table(tiny_dir, "train_flights"))
    }
    assert spark.catalog.isCached("flights")
