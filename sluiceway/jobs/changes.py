"""Change data capture (CDC) jobs: current state, history and point-in-time billing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.jobs.gateway import LOAD_CUTOFF, split_at_cutoff
from sluiceway.operators.aggregates import get_latest_per_key
from sluiceway.operators.intervals import join_state_as_of, build_validity_periods
from sluiceway.session import cut_lineage, make_scratch_path
from sluiceway.sources import catalog
from sluiceway.sources.tables import read_table
from sluiceway.sources.upserts import KeyedTable

JOB_STATE_COLUMNS = [
    "job_key",
    "record_id",
    "emitted_at",
    "job_status",
    "success",
    "take_time",
    "result_type",
]


def upsert_job_records(batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of job records into the state table under ``path`` and return that table.

    Exception responses have no job key. They are written to a quarantine table, deduplicated by
    ``record_id``.
    """
    updates = batch.filter(F.col("job_key") != "").select(JOB_STATE_COLUMNS)
    states = KeyedTable(
        f"{path}/states", updates.schema, ["job_key"], ["emitted_at", "record_id"]
    )
    quarantine = KeyedTable(
        f"{path}/quarantine", batch.schema, ["record_id"], ["logged_at"]
    )
    quarantine.merge(batch.filter(F.col("job_key") == ""))
    states.merge(updates)
    return states.read(batch.sparkSession)


def current_job_states(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Upsert the job log in two batches and return the latest record for each job."""
    output = output or make_scratch_path(spark, "job_states")
    first_batch, second_batch = split_at_cutoff(
        read_table(spark, data_dir, "job_records"), cutoff
    )
    upsert_job_records(first_batch, output)
    return upsert_job_records(second_batch, output)


CURRENT_JOB_STATES_SQL = """
SELECT job_key, record_id, emitted_at, job_status, success, take_time, result_type
FROM job_records WHERE job_key <> ''
QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY emitted_at DESC, record_id DESC) = 1
"""


def current_accounts(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LOAD_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Store the account snapshot and merge two batches of inserts, updates and deletes into it.

    Snapshot rows have no change timestamp, so any change takes precedence. Deletes are kept as
    tombstones, which prevents a late-arriving older change from restoring the account.
    """
    changes = read_table(spark, data_dir, "account_changes")
    table = KeyedTable(
        output or make_scratch_path(spark, "accounts"),
        changes.drop("logged_at").schema,
        keys=["account_id"],
        order=["changed_at", "change_id"],
    )
    snapshot = read_table(spark, data_dir, "accounts").select(
        "account_id", "team", "budget"
    )
    for batch in (snapshot, *split_at_cutoff(changes, cutoff)):
        table.merge(batch)
    active_accounts = table.read(spark).filter(
        ~F.col("change_kind").eqNullSafe("delete")
    )
    last_change_id = F.col("change_id").alias("last_change_id")
    return active_accounts.select("account_id", "team", "budget", last_change_id)


CURRENT_ACCOUNTS_SQL = """
SELECT account_id, team, budget, change_id AS last_change_id FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'
UNION ALL
SELECT account_id, team, budget, NULL FROM accounts ANTI JOIN account_changes USING (account_id)
"""


def _build_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's ``state`` history: a struct with its team, or null while deleted."""
    state = F.when(F.col("change_kind") != "delete", F.struct("team")).alias("state")
    changes = read_table(spark, data_dir, "account_changes").select(
        "account_id", F.col("changed_at").alias("at"), "change_id", state
    )
    deduplicated = get_latest_per_key(
        changes, ["account_id", "at"], ["change_id"]
    ).drop("change_id")
    snapshot = read_table(spark, data_dir, "accounts")
    initial_states = snapshot.select("account_id", F.struct("team").alias("state"))
    return cut_lineage(
        deduplicated.unionByName(initial_states, allowMissingColumns=True)
    )


def team_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each account's team membership."""
    table = (
        f"{database or catalog.create_scratch_database(spark, 'accounts')}.team_history"
    )
    periods = build_validity_periods(
        _build_membership_history(spark, data_dir), ["account_id"]
    )
    version_no = F.col("period_no").cast("int").alias("version_no")
    history = periods.select(
        "account_id", version_no, "state.team", "valid_from", "valid_to"
    )
    return catalog.create_or_overwrite_partitions(history, table)


TEAM_HISTORY_SQL = """
WITH states AS (
    SELECT account_id, NULL::TIMESTAMP AS valid_from, true AS present, team FROM accounts
    UNION ALL
    SELECT account_id, changed_at, change_kind <> 'delete', if(change_kind <> 'delete', team, NULL)
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER w OR team IS DISTINCT FROM lag(team) OVER w)
SELECT account_id, (count(*) FILTER (present) OVER w)::INT AS version_no, team, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
"""


def team_chargeback(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write a monthly bill that charges each access to the account's team as of the access time."""
    table = f"{database or catalog.create_scratch_database(spark, 'billing')}.team_bill"
    accesses = (
        read_table(spark, data_dir, "table_accesses")
        .filter(F.col("accessed_at").isNotNull())
        .select("access_id", "account_id", F.col("accessed_at").alias("at"), "charge")
    )
    accesses_with_team = join_state_as_of(
        accesses,
        _build_membership_history(spark, data_dir),
        ["account_id"],
        "access_id",
    )
    bill_month = F.trunc(F.col("at").cast("date"), "month").alias("bill_month")
    bill = accesses_with_team.groupBy(
        bill_month, F.col("state.team").alias("team")
    ).agg(
        F.count("*").alias("accesses"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.zeroifnull(F.sum("charge")).cast("decimal(22,4)").alias("total_charge"),
    )
    return catalog.create_or_overwrite_partitions(bill, table, ["bill_month"])


TEAM_CHARGEBACK_SQL = """
WITH changes AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1)
SELECT date_trunc('month', accessed_at)::DATE AS bill_month,
       CASE WHEN change_id IS NULL THEN s.team WHEN change_kind <> 'delete' THEN c.team END AS team,
       count(*) AS accesses, count(DISTINCT a.account_id) AS n_accounts,
       sum(coalesce(charge, 0))::DECIMAL(22,4) AS total_charge
FROM (SELECT DISTINCT * FROM table_accesses WHERE accessed_at IS NOT NULL) a
ASOF LEFT JOIN changes c ON a.account_id = c.account_id AND a.accessed_at >= c.changed_at
LEFT JOIN accounts s ON a.account_id = s.account_id
GROUP BY 1, 2
"""
