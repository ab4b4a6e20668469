"""CLI tests for the campaign and staged jobs, using CSV inputs small enough to verify by hand."""

import re
from pathlib import Path

import pytest

from earshot.cli import COMMANDS, build_parser, main
from earshot.plans.campaign.jobs import run_campaign
from earshot.plans.staging import jobs as staging
from earshot.plans.staging.jobs import prepare
from earshot.plans.targeting.jobs import write_send_lists
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize, scratch_path
from tests import datasets
from tests.compare import assert_same_rows, read_csv_lines, rows
from tests.limits import fail_before_file

EXPECTED_REPORT = [
    "102,20,4,2,2.0",
    "102,21,4,2,2.0",
    f"100,10,4,3,{4 / 3}",
    f"101,10,4,3,{4 / 3}",
]


def run(*args) -> None:
    main([str(arg) for arg in args])


def get_modification_times(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return datasets.write_csv_folders(
        tmp_path_factory.mktemp("in"), datasets.SMALL_DATASET
    )


@pytest.fixture(scope="module")
def output(spark, inputs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("out")
    run("campaign", inputs, folder)
    return folder


def test_report_is_headerless_csv_sorted_by_ctr_descending(output):
    assert read_csv_lines(output / "ctr") == EXPECTED_REPORT


def test_model_is_saved_with_user_dictionary(spark, output):
    model = load_model(spark, output / "model")
    assert_same_rows(model.users, enumerate(["u1", "u2", "u3", "u4"]))
    assert_same_rows(model.known_users.select("user_key"), [("u1",), ("u2",), ("u3",)])
    assert_same_rows(
        model.artist_factors.select("artist_id"), [(10,), (20,), (21,), (30,)]
    )
    settings = model.settings
    assert (settings.rank, settings.iterations, settings.regularisation) == (
        5,
        10,
        10.0,
    )


def test_start_point_two_needs_no_plays_and_does_not_modify_model(output, tmp_path):
    clicks = {
        k: v for k, v in datasets.SMALL_DATASET.items() if k.startswith("notification")
    }
    mtimes_before = get_modification_times(output / "model")
    run(
        "campaign",
        datasets.write_csv_folders(tmp_path, clicks),
        output,
        "--start-point",
        2,
    )
    assert read_csv_lines(output / "ctr") == EXPECTED_REPORT
    assert get_modification_times(output / "model") == mtimes_before


def test_start_point_two_fails_without_model(spark, inputs, tmp_path):
    with pytest.raises(SystemExit, match="holds no complete model"):
        run("campaign", inputs, tmp_path, "--start-point", 2)


def test_start_point_above_two_is_noop(spark, tmp_path):
    assert run_campaign(spark, tmp_path / "missing", tmp_path, start_point=3) is None
    assert get_modification_times(tmp_path) == {}


def test_rerun_does_not_overwrite_model_by_default(inputs, output):
    with pytest.raises(SystemExit, match="already holds a model"):
        run("campaign", inputs, output)


def test_separate_dictionaries_conflate_clicker_and_listener_ids(
    inputs, output, tmp_path
):
    options = (
        "--start-point",
        2,
        "--model-folder",
        output / "model",
        "--separate-dictionaries",
    )
    run("campaign", inputs, tmp_path, *options)
    expected = [
        f"102,20,4,3,{4 / 3}",
        f"102,21,4,3,{4 / 3}",
        "100,10,4,4,1.0",
        "101,10,4,4,1.0",
    ]
    assert read_csv_lines(tmp_path / "ctr") == expected


def test_staged_job_end_to_end(spark, inputs, tmp_path, capsys):
    run("prepare", inputs, tmp_path / "staging", "--mode", 1)
    run("prepare", inputs, tmp_path / "staging", "--mode", "evaluation")
    assert capsys.readouterr().out.splitlines() == ["10 rows staged", "14 rows staged"]
    assert "s3,2,u3,30" in read_csv_lines(tmp_path / "staging" / "input")
    assert {"102,5,u6,21", "103,4,u5,99"} <= set(
        read_csv_lines(tmp_path / "staging" / "output")
    )
    run("report-clusters", tmp_path / "staging", tmp_path)
    assert read_csv_lines(tmp_path / "ctr") == ["20,4,2,2.0", "10,5,4,1.25"]


@pytest.mark.parametrize(
    "forms", [(True, True), (True, False)], ids=["columnar", "mixed"]
)
def test_columnar_staging_gives_same_report_and_reads_only_id_columns(
    spark, inputs, tmp_path, monkeypatch, forms
):
    for mode, columnar in zip((1, 2), forms):
        csv_rows = rows(prepare(spark, inputs, tmp_path, mode).rows)
        assert_same_rows(
            prepare(spark, inputs, tmp_path, mode, columnar=columnar).rows, csv_rows
        )
    scans = []

    def materialize_spy(df, name):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.extend(re.findall(r"Format: (\w+).*ReadSchema: struct<(.*)>", plan))
        return materialize(df, name)

    for module in ("earshot.plans.staging.jobs", "earshot.operators.reports"):
        monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    staging.report_clusters(spark, tmp_path, tmp_path)
    assert read_csv_lines(tmp_path / "ctr") == ["20,4,2,2.0", "10,5,4,1.25"]
    id_schema = "user_id:bigint,artist_id:bigint"
    assert scans == [
        ("Parquet" if columnar else "CSV", id_schema) for columnar in forms
    ]


def test_rejects_staged_table_without_metadata_file(
    spark, inputs, tmp_path, monkeypatch
):
    prepare(spark, inputs, tmp_path, 1)
    fail_before_file(monkeypatch, "_STAGED.json")
    with pytest.raises(InterruptedError):
        prepare(spark, inputs, tmp_path, 2, separate_dictionaries=True)
    with pytest.raises(
        FileNotFoundError, match="output holds no completely written table"
    ):
        staging.report_clusters(spark, tmp_path, tmp_path)


def test_first_step_can_rerun_with_new_listeners(spark, inputs, tmp_path):
    for mode in (1, 2):
        run("prepare", inputs, tmp_path / "staging", "--mode", mode)
    new_plays = [f"new{i},1533115844,s3,20180801" for i in range(4) for _ in range(5)]
    extended = {
        **datasets.SMALL_DATASET,
        "activity": datasets.SMALL_DATASET["activity"] + new_plays,
    }
    run(
        "prepare",
        datasets.write_csv_folders(tmp_path / "in", extended),
        tmp_path / "staging",
    )
    run("report-clusters", tmp_path / "staging", tmp_path)
    assert read_csv_lines(tmp_path / "ctr") == ["20,4,2,2.0", "10,5,4,1.25"]


def test_clicks_can_be_staged_with_separate_dictionary(spark, inputs, tmp_path):
    run("prepare", inputs, tmp_path, "--mode", 2, "--separate-dictionaries")
    assert "100,0,u3,10" in read_csv_lines(tmp_path / "output")
    run("prepare", inputs, tmp_path, "--mode", 1)
    run("report-clusters", tmp_path, tmp_path)
    assert read_csv_lines(tmp_path / "ctr") == [f"20,4,3,{4 / 3}", "10,5,5,1.0"]
    run("prepare", inputs, tmp_path, "--mode", 2)
    run("report-clusters", tmp_path, tmp_path)
    assert read_csv_lines(tmp_path / "ctr") == ["20,4,2,2.0", "10,5,4,1.25"]


@pytest.mark.parametrize("song", ["\ufeffs1", "#s1"])
def test_staging_preserves_leading_bom_or_hash_in_first_key(spark, tmp_path, song):
    tables = {"activity": [("u1", "1", song, "d")], "song_artist": [(song, 10)]}
    staged = prepare(
        spark, datasets.write(tmp_path / "in", tables), tmp_path / "staging"
    )
    assert rows(staged.rows) == [(song, 0, "u1", 10)]


def test_csv_notification_ids_are_strings_by_default(spark, output, tmp_path):
    logs = {"notification_clicks": ["007,u1,20180826"], "notification_actor": ["7,10"]}
    options = {"start_point": 2, "model_folder": output / "model"}
    folder = datasets.write_csv_folders(tmp_path / "in", logs)
    assert rows(run_campaign(spark, folder, tmp_path, **options)) == []
    report = run_campaign(
        spark, folder, tmp_path, text_notification_id=False, **options
    )
    assert rows(report) == [(7, 10, 1, 1, 1.0)]


def test_rejects_feed_present_as_both_csv_and_parquet(spark, tmp_path):
    datasets.write_csv_folders(tmp_path, datasets.SMALL_DATASET)
    with pytest.raises(SystemExit, match="holds both"):
        run("campaign", datasets.write(tmp_path, {}), tmp_path / "out")


def test_job_cleans_up_scratch_directory(spark, inputs, tmp_path):
    scratch_dir = Path(scratch_path(spark, "anything").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    assert run_campaign(spark, inputs, tmp_path).count() == len(EXPECTED_REPORT)
    assert set(scratch_dir.iterdir()) == paths_before


def test_step_rejects_incomplete_upstream_output(spark, inputs, tmp_path):
    with pytest.raises(SystemExit, match="no committed table"):
        run("prepare", inputs, tmp_path, "--mode", 2)
    datasets.write_csv_folders(tmp_path, {"input": ["s1,0,u1,10"]})
    with pytest.raises(SystemExit, match="no completely written table"):
        run("report-clusters", tmp_path, tmp_path)


def test_top_k_from_model_folder(spark, tmp_path):
    user_factors = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])]
    artist_factors = [
        (10, [2.0, 1.0]),
        (20, [-1.0, 2.0]),
        (21, [-1.0, 2.0]),
        (30, [1.0, 1.0]),
    ]
    user_keys = [(0, "u1"), (1, "u2")]
    tables = {
        "model_users": user_keys,
        "user_factors": user_factors,
        "artist_factors": artist_factors,
    }
    run("import-model", datasets.write(tmp_path / "tables", tables), tmp_path / "model")
    run("top-artists", tmp_path / "model", "--k", 1, "--save-to", tmp_path / "artists")
    run(
        "top-users",
        tmp_path / "model",
        "20,30,99",
        "--k",
        2,
        "--save-to",
        tmp_path / "users",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "artists")),
        [(0, 1, 10, 2.0), (1, 1, 10, 1.5), (2, 1, 20, 2.0)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "users")),
        [
            (20, 1, 2, None, 2.0),
            (20, 2, 1, "u2", 0.5),
            (30, 1, 0, "u1", 1.0),
            (30, 2, 1, "u2", 1.0),
        ],
    )


def test_send_lists_are_partitioned_by_notification_and_fully_overwritten(
    spark, odd, tmp_path
):
    (tmp_path / "notification_id=12345").mkdir()
    send_lists = write_send_lists(spark, odd, odd, tmp_path, percent=10)
    expected = [row[1:] for row in rows(send_lists) if row[0] == 19]
    assert expected and not (tmp_path / "notification_id=12345").exists()
    assert_same_rows(spark.read.parquet(str(tmp_path / "notification_id=19")), expected)


def test_cli_streams_play_counts_and_reads_output_table(spark, inputs, tmp_path):
    run("stream-play-counts", inputs, tmp_path / "counts", "--max-files", 1)
    run(
        "read-table", tmp_path / "counts", "play_counts", "--save-to", tmp_path / "copy"
    )
    counts = rows(spark.read.parquet(str(tmp_path / "copy")))
    assert len(counts) == 8 and ("u1", 10, 2) in counts
    with pytest.raises(SystemExit, match=r"it holds \['play_counts'\]"):
        run("read-table", tmp_path / "counts", "plays")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--help"])
    assert f"usage: earshot {command}" in capsys.readouterr().out
