"""Generate small synthetic tables covering the edge cases their schemas allow.

Values are drawn from small pools to force collisions. The data includes hrefs that differ only in
case or repeat across accounts, null array elements, cyclic links, timestamps on and one microsecond
from each boundary, revisions that change a grain's namespace, and duplicate rows.
"""

from datetime import datetime, timedelta
from itertools import count
from random import Random

from fleetgauge.operators.azure import DEFAULT_COUNTERS
from tests.builders import CPU_IDLE, GIB, MEMORY_USED, at

TEXTS = [
    None,
    "",
    "plain",
    ' "quoted", ',
    "two\r\nlines\r",
    "back\\slash\\",
    "#größe ☁",
    "null",
]
DATES = [
    *(
        None,
        "",
        "soon",
        "2023/02/30",
        "2023/1/5",
        "2023/01/05\n",
        "2023/01/05 25:00:00",
    ),
    *("2020/05/05", "2023/11/01", "2023/10/31 23:59:59", "2023/10/31 20:00:00 -0800"),
    *("2023/11/01 03:00:00 +0530", "2023-01-31T00:00:00Z", "2023/11/02", "2024/03/01"),
]
MEMORIES = [
    None,
    "",
    "0",
    "1.5",
    "2 GiB",
    "512",
    "1024",
    "1 gb",
    "2 GB",
    "3.75 GB",
    "8388608 KB",
]
CLOUD_NAMES = [
    None,
    "AzureRM N",
    "AZURERM S",
    "azure W",
    "AWS E",
    "EC2 W",
    "Google",
    "My AWS",
]
BOUNDARIES = [
    at(text) for text in ("01-01", "01-15", "01-17", "01-17 12:00", "01-24", "01-31")
]
COUNTERS = [
    *(name for pair in DEFAULT_COUNTERS.values() for name in pair),
    r"\NetworkInterface\PacketsReceived",
    r"\Spooler(_Total)\Avg. Backlog",
]
REGIONS = ["us-east-1", "eu-west-1"]
ACCOUNTS = [1, 2, 3, 4, 5, 6, 11, 12, 99]


class _EdgeCaseGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        self._serial = count()

    def pick(self, *options):
        return self.choice(options)

    def new_id(self):
        """Return a unique ID that is uncorrelated with row creation order."""
        return self.randrange(10**6) * 10**6 + next(self._serial)

    def any_case(self, text):
        return self.pick(text, text, text, text.upper())

    def some(self, factory, max_size=3):
        """Generate a list that may be null, be empty or contain nulls."""
        items = [
            None if self.random() < 0.1 else factory()
            for _ in range(self.randint(0, max_size))
        ]
        return None if self.random() < 0.1 else items

    def moment(self) -> datetime:
        if self.random() < 0.5:
            return at("01-01") + timedelta(minutes=self.randrange(-2_000, 45_000))
        offset = self.pick(0, 0, -1e-6, 1e-6, -20, -290, -900, -1200, 1200, 3600)
        return self.choice(BOUNDARIES) + timedelta(seconds=offset)

    def href(self, kind, pool_size=6):
        return self.any_case(f"/{kind}/{self.randrange(pool_size)}")

    def links(self, **targets):
        entries = [None, {"rel": None, "href": "/x"}]
        for rel, kind in targets.items():
            for _ in range(self.pick(0, 1, 1, 1, 1, 2)):
                href = self.href(kind) if self.random() < 0.9 else self.pick(None, "")
                entries.append({"rel": self.any_case(rel), "href": href})
        return None if self.random() < 0.05 else self.sample(entries, len(entries))

    def attributes(self):
        keys = [
            "root_volume_type_uid",
            "resource_group",
            "Resource Group",
            "account_type",
            "é",
        ]
        attrs = {
            key: self.choice(TEXTS[:4]) for key in self.sample(keys, self.randint(0, 4))
        }
        return self.pick(None, attrs, attrs)

    def resources(self, kind, most_fetches=1):
        """Yield the common columns for every fetch of each account's resources of this kind."""
        for account_id in ACCOUNTS:
            for href in sorted({self.href(kind) for _ in range(12)}):
                for _ in range(self.randint(1, most_fetches)):
                    yield {
                        "fetch_id": self.new_id(),
                        "fetched_at": self.moment(),
                        "account_id": account_id,
                        "cloud_href": self.pick(*["/a"] * 9, "/b", "/b", "/gone"),
                        "href": href,
                        "name": self.choice(TEXTS),
                        "description": self.choice(TEXTS),
                        "resource_uid": self.pick(
                            None, "", "u1", "U1", "u2", "u3", "x@IMAGES/y"
                        ),
                        "size": self.pick(None, 0, 8, 8, 100),
                        "created_at": self.choice(DATES),
                        "updated_at": self.choice(DATES),
                        "cloud_specific_attributes": self.attributes(),
                    }

    def accounts(self):
        failures = {3: "session", 5: "clouds", 12: "session"}
        organizations = {1: 7, 2: 0, 3: 8, 4: 8, 5: 7, 6: None, 11: 7, 12: 7}
        for account_id, org_id in organizations.items():
            yield {
                "account_id": account_id,
                "org_id": org_id,
                "account_name": self.choice(TEXTS),
                "account_url": self.pick(
                    None, "", "junk", "https://a.example/x", "http://b/c"
                ),
                "failed_stage": failures.get(account_id),
            }

    def clouds(self):
        failures = [
            None,
            [],
            [],
            [],
            [None],
            [None, "volumes"],
            ["instance_types"],
            ["instances"],
        ]
        for account_id in ACCOUNTS:
            primary_name = "AzureRM N" if account_id in (1, 2) else "AWS E"
            links = [
                {"rel": rel, "href": "/x"} for rel in ("Volumes", "volume_snapshots")
            ]
            for href in ("/a", "/b"):
                is_healthy = href == "/a"
                yield {
                    "account_id": account_id,
                    "cloud_href": href,
                    "display_name": (
                        primary_name if is_healthy else self.choice(CLOUD_NAMES)
                    ),
                    "tenant_uid": self.pick(None, "", "t1", "T1", "t2", "t3"),
                    "links": (
                        links
                        if is_healthy
                        else self.links(volumes="x", volume_snapshots="x")
                    ),
                    "failed_stages": None if is_healthy else self.choice(failures),
                }

    def cloud_catalog(self):
        for kind in ("instance_type", "volume_type", "placement_group"):
            for row in self.resources(kind):
                memory = self.choice(MEMORIES + MEMORIES[5:] * 2)
                cores = self.pick(None, 0, 1, 1, 2, 2, 4, 4, 8)
                yield row | {"kind": kind, "memory": memory, "cpu_count": cores}

    def instances(self):
        def make_attachment():
            device = self.pick(
                None, "OSDISK", "/dev/sda1", "persistent-disk-0", "/dev/sdf"
            )
            return {
                "device_id": device,
                "volume_href": self.pick(None, *[self.href("volume")] * 4),
            }

        def make_metric():
            name = self.any_case(self.pick(CPU_IDLE, MEMORY_USED))
            return dict(
                zip(("plugin", "view"), self.pick(*[name.split(":")] * 5, [name, None]))
            )

        for row in self.resources("instance", most_fetches=4):
            yield row | {
                "state": self.pick(None, "stopped", "Stopped", "operational"),
                "private_ip_addresses": self.some(
                    lambda: self.pick("10.0.0.1", "10.0.0.2", "")
                ),
                "links": self.links(instance_type="instance_type"),
                "volume_attachments": self.some(make_attachment, 4),
                "monitoring_metrics": self.some(make_metric, 7),
            }

    def disk_volumes(self):
        for row in self.resources("volume", most_fetches=4):
            group = (
                {"placement_group": "placement_group"} if self.random() < 0.5 else {}
            )
            yield row | {
                "status": self.pick(
                    None, "available", "available", "AVAILABLE", "In-Use"
                ),
                "placement_group": self.pick(None, {"name": self.choice(TEXTS)}),
                "links": self.links(
                    volume_type="volume_type",
                    parent_volume_snapshot="snapshot",
                    **group,
                ),
            }

    def volume_snapshots(self):
        for row in self.resources("snapshot"):
            owner = self.pick(None, "", "t1", "T2", "t3")
            yield row | {
                "aws_owner_id": owner,
                "links": self.links(parent_volume="volume"),
            }

    def resource_tags(self):
        names = [
            None,
            "",
            "keep",
            "a=b=c",
            "=",
            "meta:owner=",
            "meta:owner=Ann",
            "META:OWNER=ann",
        ]
        names += ["meta:owner=bo", "(untagged)", 'q="x",y']
        for kind in ("instance", "volume", "snapshot", "placement_group"):
            for row in self.resources(kind):
                tags = self.some(lambda: {"name": self.choice(names)}, 4)
                yield {
                    "account_id": row["account_id"],
                    "resource_href": row["href"],
                    "tags": tags,
                }

    def monitoring_data(self):
        pools = {
            CPU_IDLE: [
                [None, 0, 50.5, 99],
                [0, 0, 10, 20],
                [96, 99.5, 0],
                [0],
                [80, 100, None],
            ],
            MEMORY_USED: [[None, 0, GIB / 4, GIB / 2], [GIB], [GIB, 3 * GIB]],
            CPU_IDLE.upper(): [[5]],
        }
        for row in self.resources("instance"):
            for metric, choices in pools.items():
                values = self.choice(choices)
                for _ in range(self.randint(0, 7)):
                    yield {
                        "fetch_id": self.new_id(),
                        "account_id": row["account_id"],
                        "instance_href": row["href"],
                        "metric": metric,
                        "window_start": self.moment(),
                        "variables_data": self.variables(values),
                    }

    def variables(self, values):
        def make_variable():
            points = self.choices(values, k=self.pick(0, 3, 8, 16, 30))
            return {"points": None if self.random() < 0.1 else points}

        return self.some(make_variable)

    def azure_vms(self):
        def make_extension():
            return {
                "name": self.pick(
                    None, "IaaSDiagnostics", "LINUXDIAGNOSTIC", "LinuxDiagnostic"
                ),
                "provisioning_state": self.pick(
                    None, "Failed", "Succeeded", *["succeeded"] * 4
                ),
                "public_settings": self.pick(None, "ü" * 300, *["x" * 301] * 4),
            }

        def make_status():
            return {
                "display_status": self.pick(
                    None, "VM stopped", "vm RUNNING", "VM running"
                )
            }

        for index in range(40):
            profile = {
                f"{os}_configuration": self.pick(None, {})
                for os in ("windows", "linux")
            }
            subscription = self.any_case(f"sub-{self.randrange(5)}")
            yield {
                "resource_id": f"vm-{index}",
                "subscription_id": subscription,
                "subscription_name": f"name of {subscription.lower()}",
                "resource_group": self.choice(TEXTS[1:]),
                "name": self.choice(TEXTS[1:]),
                "location": self.pick("north", "south"),
                "os_profile": self.pick(None, *[profile] * 8),
                "statuses": self.some(make_status, 4),
                "extensions": self.some(make_extension, 6),
            }

    def aws_listings(self):
        def make_ids(field):
            return self.some(
                lambda: {field: self.pick(None, *[f"r-{self.randrange(8)}"] * 5)}, 5
            )

        for page_id in range(12):
            yield {
                "page_id": page_id,
                "region": self.choice(REGIONS),
                "reservations": self.some(
                    lambda: {"instances": make_ids("instance_id")}
                ),
                "workspaces": make_ids("workspace_id"),
            }

    def metric_grains(self):
        for _ in range(3_000):
            is_azure = self.random() < 0.8
            namespace = (
                "Azure/Guest"
                if is_azure
                else "AWS/" + self.pick("EC2", "EC2", "WorkSpaces")
            )
            statistics = ("average", "maximum", "minimum", "total")
            yield {
                name: self.pick(None, 0, 3, GIB, 2.25 * GIB) for name in statistics
            } | {
                "fetch_id": self.new_id(),
                "namespace": self.pick("Other", *[namespace] * 7),
                "region": self.choice(REGIONS),
                "resource_id": (
                    f"vm-{self.randrange(42)}" if is_azure else f"r-{self.randrange(9)}"
                ),
                "metric": self.choice(COUNTERS) if is_azure else "CPUUtilization",
                "ts": self.moment(),
                "sample_count": self.pick(None, 0, 1, 4),
            }

    def cloud_samples(self):
        series = [
            (
                "AWS/EC2",
                "CPUUtilization",
                [[0, 1, 4.5], [80, 100, 101], [None, -1, 5, 50]],
            ),
            ("AWS/WorkSpaces", "UserConnected", [[0, None], [1], [None, 0, 1, 1, 0.5]]),
            *(("Azure/Guest", name, [[None, 0, 0, GIB]]) for name in COUNTERS[2:6]),
        ]
        for index in range(7):
            for region in REGIONS:
                for namespace, metric, choices in series:
                    resource = {
                        "namespace": namespace,
                        "region": region,
                        "resource_id": f"r-{index}",
                    }
                    values = self.choice(choices)
                    for _ in range(self.randint(0, 5)):
                        yield from self.burst(resource | {"metric": metric}, values)
        for hour in range(240):
            ts = at("01-08") + timedelta(hours=hour)
            load = (30 if ts.weekday() < 5 and 8 <= ts.hour < 18 else 1) + ts.day / 8
            series = {
                "namespace": "AWS/EC2",
                "region": "far",
                "metric": "CPUUtilization",
            }
            reading = {
                "resource_id": "office",
                "ts": ts,
                "value": load,
                "received_at": ts,
            }
            yield series | reading | {"sample_id": self.new_id()}

    def burst(self, series, values):
        ts = self.moment()
        for _ in range(self.randint(1, 12)):
            delay = timedelta(seconds=self.pick(-1, 0, 0.5, 3600, 3601, 200_000))
            reading = {
                "ts": ts,
                "value": self.choice(values),
                "received_at": ts + delay,
            }
            yield series | reading | {"sample_id": self.new_id()}
            ts += timedelta(
                seconds=self.pick(0, 15, 15, 900, 900, 1200, 1200.001, 3600, 86_400)
            )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, in arbitrary order."""
    generator = _EdgeCaseGenerator(seed)
    unique_tables = ("accounts", "clouds", "azure_vms", "aws_listings")
    redelivered_tables = (
        "cloud_catalog",
        "instances",
        "disk_volumes",
        "volume_snapshots",
    )
    redelivered_tables += (
        "resource_tags",
        "monitoring_data",
        "metric_grains",
        "cloud_samples",
    )
    tables = {
        name: list(getattr(generator, name)())
        for name in unique_tables + redelivered_tables
    }
    reservations = [{"instances": [{"instance_id": "office"}]}]
    tables["aws_listings"].append(
        {"page_id": -1, "region": "far", "reservations": reservations}
    )
    for name in redelivered_tables:
        tables[name] += generator.choices(tables[name], k=len(tables[name]) // 5)
        generator.shuffle(tables[name])
    return tables
