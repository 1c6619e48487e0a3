"""End-to-end CLI tests, from raw CSV files to streaming alerts. All flows are synthetic."""

import shlex

import pytest

from flowscope.cli import parse_command
from flowscope.queries.tables import TableCatalog
from flowscope.sources.topics import FileBroker
from flowscope.streaming.monitors import ConfusionMatrixMonitor
from tests.made_up import LOGIN_ATTACK, WEB_FLOW, as_csv, make_flow


def test_end_to_end_from_csv_to_streaming_alerts(spark, small_dir, tmp_path, capsys):
    def run_cli(command):
        parse_command(shlex.split(command.replace("@", f"{tmp_path}/")))(spark)

    def count_rows(name):
        return spark.read.parquet(str(tmp_path / name)).count()

    flows = [make_flow(i, LOGIN_ATTACK if i % 4 == 0 else WEB_FLOW) for i in range(40)]
    flows.append(make_flow(40, min_ttl=None))
    lines = [",".join(WEB_FLOW), *map(as_csv, flows), "not a flow"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    (tmp_path / "schema.json").write_text(
        TableCatalog(spark, small_dir).schema().json()
    )

    run_cli(
        "ingest @export.csv --schema @schema.json -d @flows.parquet --rejected @rejected"
    )
    assert (count_rows("flows.parquet"), count_rows("rejected")) == (41, 1)

    run_cli("""setup tree --grid '{"maxDepth": [0, 2]}' -o @setup""")
    run_cli(
        "train -s @setup -d @flows.parquet --schema @schema.json --folds 2 -p 2 -o @model"
    )
    run_cli("evaluate @model -d @flows.parquet")
    report = capsys.readouterr().out
    assert "dst_port" in report and "accuracy | 1.0" in " ".join(report.split())

    run_cli("score @model -d @flows.parquet -o @scores --keep flow_id --unusable keep")
    assert count_rows("scores") == 41

    run_cli(
        "replay -d @flows.parquet --schema @schema.json -b @broker -t flows -f json"
    )
    topic_args = "@model --schema @schema.json -b @broker -t flows -f json --once"
    run_cli(f"detect {topic_args} --keep src_addr")
    assert LOGIN_ATTACK["src_addr"] in capsys.readouterr().out

    run_cli("archive -b @broker -t flows -o @archive --once")
    run_cli(f"quarantine {topic_args.replace('@broker', '@archive')} -o @quarantine")
    run_cli(
        "watch @model --schema @schema.json --folder @flows.parquet --once -o @predictions"
    )
    assert (count_rows("predictions"), count_rows("quarantine")) == (40, 1)

    run_cli(f"monitor {topic_args} --kind confusion -o @confusion")
    totals = ConfusionMatrixMonitor(spark, str(tmp_path / "confusion")).read().first()
    assert (totals.tn, totals.fp, totals.fn, totals.tp) == (30, 0, 0, 10)
    run_cli("report @confusion --kind confusion -o @confusion_copy")
    run_cli("explain @model --kind importances -d @flows.parquet -o @importances")
    assert (count_rows("confusion_copy"), count_rows("importances")) == (1, 20)

    family_model = f"{small_dir}#family_tree"
    run_cli(
        f"alert {topic_args} --family-model {family_model} --alert-topic alerts --checkpoint @progress"
    )
    assert FileBroker(spark, str(tmp_path / "broker")).read("alerts").count() == 10

    source_args = (
        "--folder @export.csv --header --schema @schema.json --checkpoint @forwarded"
    )
    run_cli(f"forward {source_args} -b @broker -t trial -n 7 --once")
    assert FileBroker(spark, str(tmp_path / "broker")).read("trial").count() == 7


def test_rejects_unknown_message_format():
    with pytest.raises(SystemExit):
        parse_command(shlex.split("detect model --schema s -b folder -t flows -f xml"))
