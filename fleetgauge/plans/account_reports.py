"""Account scoping and leading columns shared by the management account reports."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.operators.scope import resolve_account_scope, filter_login_accounts
from fleetgauge.parameters import AccountList, ParameterError, normalize_account_list
from fleetgauge.runtime import materialize
from fleetgauge.sinks.reports import Field
from fleetgauge.sources.tables import Tables

LEADING_COLUMNS = (
    "account_id",
    "href",
    "account_name",
    "cloud_account_id",
    "cloud",
    "name",
)

# Display headers that every account report starts with.
LEADING_FIELDS = (
    Field("Account_ID", "account_id"),
    Field("Account_Name", "account_name"),
    Field("Cloud_Account_ID", "cloud_account_id"),
    Field("Cloud", "cloud"),
)


def load_report_tables(
    spark: SparkSession, data_dir: str, accounts: AccountList | None, org_id: int | None
) -> Tables:
    """Call :func:`load_requested_tables`, requiring at least one account with a valid login."""
    tables = load_requested_tables(spark, data_dir, accounts, org_id)
    if accounts is None and filter_login_accounts(tables.accounts).isEmpty():
        raise ParameterError("no account is left to report on")
    return tables


def load_requested_tables(
    spark: SparkSession, data_dir: str, accounts: AccountList | None, org_id: int | None
) -> Tables:
    """Load tables filtered to a list of accounts, or to a parent and its organization's children.

    Loads all accounts if ``accounts`` is None. Raises if no requested account has a valid login.
    """
    tables = Tables(spark, data_dir)
    if accounts is None:
        if org_id:
            raise ParameterError(
                "an organization is reached through its parent account; name it"
            )
        return tables
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(normalize_account_list(accounts)).alias("accounts"),
        F.lit(org_id).cast("long").alias("org_id"),
    )
    account_ids = materialize(
        resolve_account_scope(request, tables.accounts).select("account_id")
    )
    account_count = account_ids.count()
    if account_count == 0:
        raise ParameterError("no account is left to report on")
    return Tables(spark, data_dir, broadcast_if_small(account_ids, account_count))
