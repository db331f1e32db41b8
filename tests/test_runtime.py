"""Tests for the shared folder, shuffle sizing, concurrent actions and the CLI."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetgauge import cli, runtime
from fleetgauge.jobs import JOBS
from tests import builders as make
from tests.builders import read_csv_column
from tests.comparison import assert_rows


def make_fake_session(master, settings):
    sc = SimpleNamespace(
        master=master,
        defaultParallelism=8,
        getCheckpointDir=lambda: None,
        getLocalProperty={}.get,
    )
    return SimpleNamespace(conf=settings, sparkContext=sc)


def test_output_defaults_to_unique_folder_in_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    first = runtime.resolve_output_folder(session, None)
    second = runtime.resolve_output_folder(session, None)
    assert first.startswith("hdfs:///scratch/fleetgauge-") and first != second


def test_run_folder_scopes_default_output_until_exit(spark, out):
    def get_output_parent():
        return runtime.resolve_output_folder(spark, None).rpartition("/")[0]

    with pytest.raises(ZeroDivisionError), runtime.run_folder(spark, out):
        with runtime.run_folder(spark) as nested_folder:
            assert get_output_parent() == nested_folder and nested_folder.startswith(
                f"{out}/"
            )
        assert [
            get_output_parent(),
            *runtime.run_concurrently(spark, [get_output_parent]),
        ] == [str(out)] * 2
        assert runtime.resolve_output_folder(spark, "chosen") == "chosen"
        with ThreadPoolExecutor() as pool:
            assert pool.submit(get_output_parent).result() == runtime.get_shared_folder(
                spark
            )
        raise ZeroDivisionError
    assert get_output_parent() == runtime.get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    "master, input_bytes, partitions",
    [
        ("local[8]", 0, 8),
        ("yarn", 0, 200),
        ("yarn", 2**40, 32_768),
        ("yarn", 2**50, 200_000),
    ],
)
def test_shuffle_partitions_scale_with_input_size(master, input_bytes, partitions):
    assert (
        runtime.estimate_shuffle_partitions(make_fake_session(master, {}), input_bytes)
        == partitions
    )


def test_shuffle_partitions_are_tuned_only_when_unset(spark, sample_dir):
    session = spark.newSession()
    setting = runtime.SHUFFLE_PARTITIONS_SETTING
    session.conf.set(setting, 3)
    with runtime.shuffles_fitted_to(session, sample_dir):
        assert session.conf.get(setting) == "3"
    session.conf.unset(setting)
    with runtime.shuffles_fitted_to(session, sample_dir):
        assert session.conf.get(setting) == str(spark.sparkContext.defaultParallelism)
    assert session.conf.get(setting, None) is None


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    counts = runtime.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    )
    assert counts == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_cli_passes_options_to_job(spark, land, out):
    data_dir = land(
        accounts=[make.make_account(1), make.make_account(2)],
        clouds=[make.make_cloud(account_id=n) for n in (1, 2)],
        instances=[make.instance("i", account_id=n) for n in (1, 2)],
    )
    options = f"--report-name acme --accounts 2 --no-count-disks --output-dir {out}"
    cli.main(
        ["vm_inventory_report", data_dir, *options.split(), "--save", f"{out}/rows"]
    )
    assert read_csv_column(out / "acme_vm_inventory", "Number_of_Attached_Disks") == [
        "N/A"
    ]
    assert_rows(spark.read.parquet(f"{out}/rows"), [(2, "i")], "account_id", "href")


def test_cli_reports_invalid_parameter(spark, land, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["old_snapshots_report", land(), "--cutoff", "autumn"])
    assert exc_info.value.code == 2 and "unreadable date" in capsys.readouterr().err


def test_cli_converts_options_to_parameter_types():
    arguments = (
        "azure_vm_metrics_report data --days 7 --counters a b --skip-null".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.days, options.counters, options.skip_null) == (7, ["a", "b"], True)


def test_every_job_has_help_and_is_in_the_readme(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
        assert f"`{name}`" in readme
