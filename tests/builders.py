"""Builders for synthetic test rows, and helpers for writing and reading test files."""

import csv
import uuid
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetgauge.sources.schemas import SCHEMAS

GIB = 2.0**30
CPU_IDLE = "cpu-0:cpu-idle"
MEMORY_USED = "memory:memory-used"

_ids = count(1_000)


def at(text: str) -> datetime:
    """Parse a string such as ``01-20 10:00`` as a naive UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def links(**hrefs):
    return [{"rel": rel, "href": href} for rel, href in hrefs.items()]


def make_account(account_id=1, **values):
    return {"account_id": account_id, "account_name": f"account {account_id}"} | values


def make_cloud(display_name="AWS East", **values):
    storage_links = links(volumes="/volumes", volume_snapshots="/snapshots")
    cloud_key = {"account_id": 1, "cloud_href": "/c"}
    return cloud_key | {"display_name": display_name, "links": storage_links} | values


def make_resource(href, **values):
    """Build a base row for the instance, volume, snapshot or catalog table."""
    fetch = {"fetch_id": next(_ids), "fetched_at": at("01-01")}
    return (
        fetch
        | {"account_id": 1, "cloud_href": "/c", "href": href, "name": href}
        | values
    )


def instance(href, type_href=None, metrics=(CPU_IDLE, MEMORY_USED), **values):
    metric_entries = [
        dict(zip(("plugin", "view"), metric.split(":"))) for metric in metrics
    ]
    return (
        make_resource(
            href,
            links=links(instance_type=type_href),
            monitoring_metrics=metric_entries,
        )
        | values
    )


def instance_type(href, memory, cpu_count=2):
    return make_resource(href, kind="instance_type", memory=memory, cpu_count=cpu_count)


def make_volume(href, **values):
    return make_resource(href, status="available", size=10) | values


def make_snapshot(href, parent=None, **values):
    defaults = {"created_at": "2020/01/01", "size": 1}
    return make_resource(href, links=links(parent_volume=parent)) | defaults | values


def make_tags(href, *names, **values):
    return {
        "account_id": 1,
        "resource_href": href,
        "tags": [{"name": n} for n in names],
    } | values


def make_window(href, metric, points, start="01-10", **values):
    series = {
        "account_id": 1,
        "instance_href": href,
        "metric": metric,
        "window_start": at(start),
    }
    return (
        series
        | {"fetch_id": next(_ids), "variables_data": [{"points": points}]}
        | values
    )


def make_extension(name="LinuxDiagnostic", state="Succeeded", settings="x" * 301):
    return {"name": name, "provisioning_state": state, "public_settings": settings}


def vm(name, *extensions, power="VM running", **values):
    return {
        "resource_id": f"/vms/{name}",
        "subscription_id": "sub-a",
        "resource_group": "group",
        "name": name,
        "location": "north",
        "os_profile": {"linux_configuration": {}},
        "statuses": [
            {"display_status": "Provisioning succeeded"},
            {"display_status": power},
        ],
        "extensions": list(extensions),
    } | values


def make_grain(resource_id, metric, time, average, maximum=None, **values):
    series = {"namespace": "Azure/Guest", "region": "north", "resource_id": resource_id}
    statistics = {
        "metric": metric,
        "ts": at(time),
        "average": average,
        "maximum": maximum,
    }
    return {"fetch_id": next(_ids)} | series | statistics | values


def make_listing(instances=(), workspaces=(), region="us-east-1"):
    return {
        "page_id": next(_ids),
        "region": region,
        "reservations": [{"instances": [{"instance_id": name} for name in instances]}],
        "workspaces": [{"workspace_id": name} for name in workspaces],
    }


def sample(resource_id, time, value, **values):
    """Build an EC2 CPU utilization sample, with ``values`` overriding the defaults."""
    series = {"namespace": "AWS/EC2", "region": "us-east-1", "metric": "CPUUtilization"}
    reading = {
        "resource_id": resource_id,
        "ts": at(time),
        "value": value,
        "received_at": at(time),
    }
    return {"sample_id": next(_ids)} | series | reading | values


def make_desktop_sample(resource_id, time, value=1, **values):
    series = {"namespace": "AWS/WorkSpaces", "metric": "UserConnected"}
    return sample(resource_id, time, value, **series) | values


def write_tables(folder: Path, **tables) -> str:
    """Append a Parquet file to each given table in ``folder``, creating missing tables as empty."""
    for name, table in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(table.struct)
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            # Write, then rename, so that a running stream never sees a partial file.
            pq.write_table(arrow_table, path / "_incoming")
            (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_csv_lines(folder: Path) -> list[str]:
    """Return a report's raw header followed by the data lines of all part files, in order."""
    parts = [part.read_text().splitlines() for part in sorted(folder.glob("*.csv"))]
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read a report's rows with the standard library CSV parser."""
    rows = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_csv_column(folder: Path, header: str) -> list[str]:
    return sorted(row[header] for row in read_csv_rows(folder))
