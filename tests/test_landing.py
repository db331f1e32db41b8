"""Tests that landing readers use little disk space and do not shuffle stored records on retry."""

import json
from pathlib import Path

from fleetgauge.runtime import get_shared_folder
from fleetgauge.sinks import merged
from fleetgauge.sources.landing import LandingReader, PartialLandingReader
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows

SCHEMA = "account_id bigint, fetch_id bigint, name string"
TABLES = {"accounts": ["names"]}


def write_names_table(landing_dir, *rows):
    (landing_dir / "names").mkdir(parents=True)
    lines = (
        json.dumps(dict(zip(("account_id", "fetch_id", "name"), row))) for row in rows
    )
    (landing_dir / "names/responses.jsonl").write_text("\n".join(lines))
    return str(landing_dir)


def test_parsed_records_use_less_disk_space_than_raw_json(spark, tmp_path, out):
    def list_files():
        folders = (Path(get_shared_folder(spark).removeprefix("file:")), out)
        return {
            path for folder in folders for path in folder.rglob("*") if path.is_file()
        }

    landing_dir = write_names_table(
        tmp_path, *((n, n, f"{n} {'name ' * 200}") for n in range(2_000))
    )
    files_before = list_files()
    df = LandingReader(spark, landing_dir, str(out), TABLES).read("names", SCHEMA)
    assert df.count() == 2_000
    assert sum(path.stat().st_size for path in list_files() - files_before) < 200_000


def test_retry_upserts_responses_without_shuffle(
    spark, tmp_path, out, configure, monkeypatch
):
    def load(batch_name, *rows):
        landing_dir = write_names_table(tmp_path / batch_name, *rows)
        request_keys = {"names": ["account_id"]}
        return PartialLandingReader(
            spark, landing_dir, str(out), TABLES, request_keys
        ).read("names", SCHEMA)

    monkeypatch.setattr(merged, "MAX_PENDING_SHARE", 100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    load(
        "first", (1, 5, "old"), (2, 5, "newer"), (3, 5, "kept"), (None, 5, "unnumbered")
    )
    df = load(
        "retry", (1, 6, "new"), (2, 4, "stale"), (4, 1, "added"), (None, None, "last")
    )
    assert count_shuffled_rows(df) == []
    assert_rows(df, [("new",), ("newer",), ("kept",), ("added",), ("last",)], "name")
