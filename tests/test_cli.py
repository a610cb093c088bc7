"""End-to-end CLI tests, from importing decoded captures to publishing the diagram files."""

import json
from pathlib import Path

import pytest

from flowloom.cli import main
from flowloom.streaming.totals import DailySummaries
from tests.rows import make_summary_line, make_summary_filename, write_parquet

INPUT_FILES = {
    "netflow/a/nfcapd.202402050000.csv": make_summary_line(
        ibyt=10**9, flg="A", in_if=1
    ),
    "netflow/a/nfcapd.202402050005.csv": make_summary_line(
        ibyt=10**9, flg="A", in_if=2
    ),
    "public.csv": "as_number,as_name,country_code,research_flag\n1,Alpha,AU,\n2,Beta,NZ,",
    "keywords.txt": "alpha\nbeta\n",
    "pinned.txt": "nz.Beta\n",
    "interfaces.csv": "router,if_index\na,1",
    f"inbox/{make_summary_filename('b')}": make_summary_line(
        sas=2, das=1, ibyt=3 * 10**9
    ),
}


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    for name, text in INPUT_FILES.items():
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).write_text(text)

    def run_cli(command: str) -> str:
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    def read_matrix(site_dir: str) -> list[list[int]]:
        return json.loads(Path(tmp_path, site_dir, "matrix.json").read_text())

    for expected_count in (2, 0):
        assert (
            run_cli("import-captures ~/netflow --captures ~/archive")
            == f"imported {expected_count} capture(s)\n"
        )
    output = run_cli(
        "run-day 20240205 a b --captures ~/archive --warehouse ~/house --public ~/public.csv"
        " --private ~/absent.csv --pinned ~/pinned.txt --interfaces ~/interfaces.csv"
    )
    assert output == "missing: 1 router-day(s)\nwritten: 1 router-day(s)\n"
    assert read_matrix("house/site") == [[0, 0, 0], [10**11, 0, 0], [0, 0, 0]]

    assert run_cli("load ~/inbox --warehouse ~/house") == "loaded 1 file(s)\n"
    assert "/history/rows/" in run_cli("compact --warehouse ~/house")
    run_cli(
        "publish --warehouse ~/house --pinned ~/pinned.txt --days 20240201 20240229"
        " --by-receiver --site ~/downloads"
    )
    assert read_matrix("downloads") == [[0, 10**11, 0], [3 * 10**11, 0, 0], [0, 0, 0]]

    run_cli("stream daily-summaries --captures ~/archive/records --state ~/live")
    assert (
        DailySummaries(spark, str(tmp_path / "live")).result().first().ibyt == 2 * 10**9
    )

    assert (
        run_cli("discard 20240205 20240205 b --warehouse ~/house")
        == "discarded 1 router-day(s)\n"
    )
    common_args = "--warehouse ~/house --public ~/public.csv"
    run_cli(
        f"follow ~/netflow --captures ~/archive {common_args} --keywords ~/keywords.txt --research-only"
    )
    assert read_matrix("house/site") == [[0, 2 * 10**11], [0, 0]]

    write_parquet(tmp_path / "nothing.parquet", [])
    with pytest.raises(SystemExit, match="1"):
        run_cli(f"rebuild --captures ~/nothing.parquet {common_args}")
    assert "no complete router-day" in capsys.readouterr().err


def test_named_query_is_written_as_parquet(spark, typical_dir, tmp_path):
    main(["query", "top_source_orgs", typical_dir, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 40


@pytest.mark.parametrize(
    "start", ["run-day 20240205", "run-day 20240230 a", "run-day 202421 a"]
)
def test_run_day_rejects_missing_routers_or_invalid_date(start):
    with pytest.raises(SystemExit, match="2"):
        main(f"{start} --captures c --warehouse w --public p".split())
