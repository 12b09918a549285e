import inspect
from datetime import date
from pathlib import Path

import pytest

from patchfirst.cli.main import main
from patchfirst.cli.parameters import parse_parameters
from patchfirst.datasets import EXTRACT_SCHEMAS
from patchfirst.registry import discover_queries
from patchfirst.runtime import session
from tests.builders import (
    cve,
    epss_raw,
    make_df,
    write_landing_file,
    score,
    make_score_file_lines,
    parse_utc,
)
from tests.support import rows


def test_end_to_end_from_landing_files_to_corrected_risk_ranking(
    spark, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    lakehouse_dir = str(tmp_path / "lakehouse")
    write_landing_file(
        landing_dir,
        "kev/a.csv",
        "cveID,dateAdded",
        f"{cve(1)},2026-01-01",
        f"{cve(2)},soon",
    )
    write_landing_file(
        landing_dir,
        "epss/a.csv",
        *make_score_file_lines(1, f"{cve(1)},0.2,0.5", f"{cve(2)},0.9,1"),
    )
    fixes = [(1, cve(2), None, "2026-01-02", parse_utc("2026-01-03"))]
    make_df(spark, EXTRACT_SCHEMAS["kev_fixes"], fixes).write.parquet(
        str(tmp_path / "fixes")
    )
    epss_raw(spark, score(cve(1), 9, 0.8)).write.parquet(
        str(tmp_path / "inbox" / "epss")
    )
    common_args = [
        "--lakehouse",
        lakehouse_dir,
        "--namespace",
        "from_cli",
        "--run-time",
        "2026-01-10T08:00",
    ]

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    assert "date_added_not_null" in run_cli("refresh", str(landing_dir), *common_args)
    assert "restored" in run_cli("replay-fixes", str(tmp_path / "fixes"), *common_args)
    assert "epss_history" in run_cli("history", *common_args)
    assert cve(1) in run_cli("stream", "alerts", str(tmp_path / "inbox"), *common_args)
    assert "threat_intel" in run_cli("describe", "column-tags", *common_args)
    assert "vendorproject" in run_cli("audit", "layouts", str(landing_dir))

    statement = "SELECT cve_id FROM from_cli_gold.kev_risk_ranked WHERE epss_score >"
    assert cve(2) not in run_cli(
        "sql", f"{statement} 0.95", *common_args, "--fail-if-any"
    )
    with pytest.raises(SystemExit, match="has rows"):
        run_cli("sql", f"{statement} 0.5", *common_args, "--fail-if-any")

    output_dir = str(tmp_path / "top")
    parameters = ["--set", "limit=1", "--set", "as_of=2026-01-12"]
    main(
        ["query", "top_20_riskiest", lakehouse_dir, *parameters, "--output", output_dir]
    )
    assert rows(spark.read.parquet(output_dir), "cve_id", "days_since_added") == [
        (cve(2), 10)
    ]


def test_describe_does_not_create_missing_lakehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="No refresh"):
        main(["describe", "tables", "--lakehouse", str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_missing_landing_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no landing folder"):
        main(
            [
                "refresh",
                str(tmp_path / "typo"),
                "--lakehouse",
                str(tmp_path / "lakehouse"),
            ]
        )


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.shuffle.partitions"
    isolated_spark = spark.newSession()
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 2)
    write_landing_file(tmp_path, "kev/a.csv", "x" * 1999)
    input_paths = [str(tmp_path), str(tmp_path / "absent")]
    with session.sized_shuffles(isolated_spark, input_paths):
        assert isolated_spark.conf.get(config_key) == spark.conf.get(config_key)
    isolated_spark.conf.unset(config_key)
    with session.sized_shuffles(isolated_spark, input_paths):
        assert isolated_spark.conf.get(config_key) == "1000"
    assert isolated_spark.conf.get(config_key, None) is None


def test_every_query_is_listed_with_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert listing.count("\n") == 2 * len(discover_queries())
    assert "top_20_riskiest(limit, as_of)" in listing


def test_every_query_is_documented_with_description():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"`{name}`" in guide and inspect.getdoc(query).splitlines()[0] in guide


def test_every_query_parameter_parses_from_string():
    examples = {
        "int": "3",
        "float": "0.5",
        "Mapping": '{"any": "true"}',
        "date": "2026-01-02",
    }
    for query in discover_queries().values():
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            (raw_value,) = (
                v
                for type_name, v in examples.items()
                if type_name in str(parameter.annotation)
            )
            assert parse_parameters(query, {parameter.name: raw_value})[parameter.name]


def test_invalid_parameters_exit_with_error():
    query = discover_queries()["kpi_overview"]
    assert parse_parameters(query, {"as_of": "2026-01-02"}) == {
        "as_of": date(2026, 1, 2)
    }
    with pytest.raises(SystemExit, match="takes"):
        parse_parameters(query, {"typo": "1"})
    with pytest.raises(SystemExit, match="Cannot read"):
        parse_parameters(query, {"threshold": "high"})
