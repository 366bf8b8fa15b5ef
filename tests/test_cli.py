"""The command line writes a query result once."""

import os

from lexiframe.__main__ import main
from tests.conftest import data_dir


def test_query_command_writes_once(spark, scratch, capsys):
    out = os.path.join(scratch, "counts")
    main(["query", "heading_level_summary", "--tables", data_dir("sf0.001"), "--out", out])
    main(["query", "heading_level_summary", "--tables", data_dir("sf0.001"), "--out", out])
    assert capsys.readouterr().out.split() == ["True", "False"]
    assert spark.read.parquet(out).count() > 0


def test_backfill_and_stream_commands(spark, scratch, capsys, tmp_path):
    import shutil
    main(["backfill", "cedict_clean", "--tables", data_dir("sf0.001"), "--root", scratch])
    assert "20260502" in capsys.readouterr().out
    folder = tmp_path / "arriving"
    folder.mkdir()
    shutil.copy(os.path.join(data_dir("sf0.001"), "cedict_lines.parquet"), folder)
    main(["stream", "cedict_clean", "--folder", str(folder), "--out", os.path.join(scratch, "s")])
    assert int(capsys.readouterr().out.strip()) > 0


def test_publish_command(spark, scratch, capsys):
    main(["publish", "--tables", data_dir("sf0.001"), "--root", scratch])
    assert "('cedict', '20260502', 'clean'" in capsys.readouterr().out
