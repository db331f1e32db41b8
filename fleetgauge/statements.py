"""Reference SQL queries that define each job's expected output with its default options.

The queries run on DuckDB against views named after the landed tables and are independent of the
Spark code. They favour clarity and correctness over performance; the tests compare each job's
output with that of its reference query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_SHARED_SQL_PATH = Path(__file__).with_name("shared_terms.sql")


def get_sql_path(job: Callable[..., DataFrame]) -> Path:
    """Return the path of ``<job name>.sql`` next to the job's module. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable[..., DataFrame]) -> str:
    """Load a job's reference query and prepend the shared CTEs that it depends on."""
    sql = get_sql_path(job).read_text()
    required_ctes: list[str] = []
    for cte in reversed(_SHARED_SQL_PATH.read_text().strip().split("\n\n")):
        name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if re.search(rf"\b{name}\b", "\n".join([sql, *required_ctes])):
            required_ctes.insert(0, cte.rstrip(","))
    cte_sql = ",\n".join(required_ctes)
    return f"WITH\n{cte_sql}\nSELECT * FROM (\n{sql})" if required_ctes else sql
