"""End-to-end tests that invoke the CLI as a scheduler would."""

import json
import shutil

import pytest

from hourcast.cli import JOBS, build_parser, main
from hourcast.models.binned_trees import BinnedTrees
from hourcast.queries.volumes import EXAMPLE_TEMPLATES
from tests.support import (
    parse_ts,
    embedded_database_url,
    rows,
    to_excel_serial,
    build_workbook,
)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def hourcast(spark, small_data_dir, home):
    """Return a job runner backed by a shared, initialized store with a published model."""

    def run_job(job, *options):
        output_dir = home / f"output-{len(list(home.glob('output-*')))}"
        common_args = [
            "--inputs",
            small_data_dir,
            "--store",
            home / "store",
            "--output",
            output_dir,
        ]
        main(
            [
                str(arg)
                for arg in (job, *options, *common_args, "--as-of", "2024-03-08T00:20")
            ]
        )
        return spark.read.parquet(str(output_dir)) if output_dir.exists() else None

    (home / "recipe.json").write_text(
        '{"boosting": {"tree_depth": 2, "iterations": 10}}'
    )
    run_job("init")
    run_job("publish", "--recipe", home / "recipe.json")
    return run_job


def test_every_job_is_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    usage = capsys.readouterr().out
    assert all(
        name in usage and function.__doc__ for name, (function, _) in JOBS.items()
    )


def test_scheduled_jobs_share_state_through_store(hourcast):
    assert hourcast("refresh").count() > 0
    trials = hourcast("tune", "--depths", 3, "--iterations", 5, 20)
    assert rows(trials.select("tree_depth", "iterations").distinct()) == [
        (3, 5),
        (3, 20),
    ]
    released = hourcast("release")
    assert set(rows(released, "tree_depth")) == {(3,)}
    # A series that the release job could not score keeps its previously published model.
    models = hourcast("show", "models")
    updated_models = models.filter("tree_depth = 3")
    assert set(rows(updated_models, "series_id")) == set(rows(released, "series_id"))
    assert set(rows(hourcast("forecast"), "series_id")) == set(
        rows(models, "series_id")
    )
    assert len(set(rows(hourcast("show", "job_status"), "job"))) == 4


@pytest.mark.parametrize(
    "command",
    [
        "audit",
        "backcast --scores --end 2024-03-04",
        "backfill --first-day 2024-03-01 --last-day 2024-03-02",
        "catch-up --start 2024-02-28",
        "evaluate --strict --by-horizon --history-from 2024-01-05",
        "incident-impact",
        "incidents",
        "naive-forecast --dry-run",
        "prepare --split 2024-02-10",
        "preview-facts --end 2024-03-05",
        "query split_summary",
        "rebuild-forecasts --start 2024-03-02 --end 2024-03-04",
        "retrain unknown_process",
        "score",
        f"templates --templates {EXAMPLE_TEMPLATES} --dry-run",
    ],
    ids=lambda command: command.split()[0],
)
def test_job_writes_non_empty_output(hourcast, command):
    assert hourcast(*command.split()).count() > 0


@pytest.mark.parametrize(
    "job, feed, table",
    [
        ("stream-counts", "operations", "streamed_counts"),
        ("stream-forecasts", "hourly_series", "streamed_forecasts"),
        ("stream-incidents", "incidents", "process_incidents"),
        ("stream-scores", "hourly_series", "daily_scores"),
        ("stream-sums", "metric_samples", "streamed_sums"),
        ("stream-verdicts", "hourly_series", "verdicts"),
    ],
)
def test_stream_processes_available_data_and_stops(
    hourcast, small_data_dir, tmp_path, job, feed, table
):
    shutil.copy(f"{small_data_dir}/{feed}.parquet", tmp_path)
    hourcast(job, "--feed", tmp_path)
    assert hourcast("show", table).count() > 0


def test_stream_requires_published_model_version(hourcast, tmp_path):
    with pytest.raises(SystemExit, match="2024-04-01 has not been published"):
        hourcast("stream-forecasts", "--feed", tmp_path, "--version", "2024-04-15")


def test_pooled_model_is_saved_to_given_path(spark, hourcast, tmp_path):
    options = ["--split", "2024-03-01", "--iterations", 2, "--depth", 3]
    forecasts = hourcast("train-pooled", "--model", tmp_path / "model", *options)
    assert rows(forecasts, "ts")[0] == (parse_ts("2024-03-01"),)
    assert len(BinnedTrees.load(spark, str(tmp_path / "model")).trees) == 2


def test_train_bands_applies_levels_and_boosting_params(hourcast):
    options = ["--split", "2024-03-01", "--iterations", 5, "--min-leaf-rows", 3]
    scores = hourcast("train-bands", "--levels", 0.2, 0.8, "--scores", *options)
    assert rows(scores.select("level").distinct()) == [(0.2,), (0.8,)]
    assert '"min_leaf_rows": 3' in hourcast("show", "band_models").first().recipe
    assert hourcast("forecast-bands").columns == ["series_id", "ts", "p20", "p80"]


@pytest.mark.parametrize("job", ["forecast", "cycle"])
def test_rejects_model_version_from_another_month(hourcast, job):
    with pytest.raises(SystemExit, match="own month's version"):
        hourcast(job, "--version", "2024-02-01")


def test_counting_rules_are_configurable_from_cli(hourcast, tmp_path):
    def get_counted_series(*options):
        return rows(
            hourcast("audit", *options).filter("outcome = 'counted'"), "series_id"
        )

    (series_id,), *_ = get_counted_series()
    (tmp_path / "rules.json").write_text(
        json.dumps({"series_id": series_id, "codes": [2]})
    )
    assert get_counted_series("--codes", -1, "--rules", tmp_path / "rules.json") == [
        (series_id,)
    ]


def test_merges_workbooks_into_store(hourcast, tmp_path):
    (tmp_path / "legacy.xlsx").write_bytes(
        build_workbook([("t", "n"), (to_excel_serial(parse_ts("2022-05-01")), 7)])
    )
    merged = hourcast("merge-workbooks", "--folder", tmp_path)
    assert rows(merged, "series_id", "ts", "fact") == [
        ("legacy", parse_ts("2022-05-01"), 7)
    ]


def test_table_round_trips_through_jdbc(spark, hourcast, tmp_path):
    (tmp_path / "db.json").write_text(json.dumps({"url": embedded_database_url(spark)}))
    table_args = [
        "model_trials",
        "--database",
        tmp_path / "db.json",
        "--database-table",
        "trials",
    ]
    hourcast("export", *table_args)
    assert (
        rows(hourcast("import", *table_args, "--split-on", "iterations", "--dry-run"))
        == []
    )
    incremental_args = [*table_args[1:-1], "hours_copy", "--start", "2024-03-07"]
    first_count, second_count = (
        hourcast("export-changes", *incremental_args).count() for _ in range(2)
    )
    assert first_count > second_count == 0
