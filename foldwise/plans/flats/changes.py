"""Jobs that apply incremental appends and corrections to the versioned deals table.

``read_table`` resolves table versions, so all jobs see the changes committed here.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, struct, to_json, xxhash64

from foldwise.operators.checks import DataCheckError, collect_distinct_values
from foldwise.operators.joins import join_with_defaults
from foldwise.operators.reshape import union_all
from foldwise.plans import job
from foldwise.plans.flats.preparation import ID, TABLE
from foldwise.sources.tables import SCHEMAS, get_table_schema, create_small_table
from foldwise.sources.versions import VersionedTable

CHANGE_ID = "change_id"
MAX_CHANGES_PER_BATCH = 10_000


def open_deals_table(spark: SparkSession, deals_path: str) -> VersionedTable:
    return VersionedTable(spark, deals_path.rstrip("/"), get_table_schema(TABLE))


@job
def load_deal_changes(
    spark: SparkSession, deals_path: str, appends: DataFrame, patches: DataFrame
) -> DataFrame:
    """Apply a batch of new deals and cell-level patches in ``change_id`` order.

    ``appends`` has ``change_id`` plus the deal columns, and ``patches`` has it plus the columns ``patch_cells``
    expects. Each change is committed atomically and ids that were already committed are skipped, so a batch
    is idempotent and can be resumed after an interruption. To revert a correction, patch the old values
    back under a new id. Returns the table's change log, where ``is_new`` marks the changes applied by this run.
    """
    table = open_deals_table(spark, deals_path)
    append_ids, patch_ids = (
        collect_distinct_values(df, CHANGE_ID, MAX_CHANGES_PER_BATCH)
        for df in (appends, patches)
    )
    if {*append_ids} & {*patch_ids} or not all(
        df.filter(isnull(CHANGE_ID)).isEmpty() for df in (appends, patches)
    ):
        raise DataCheckError(
            f"Every row needs a {CHANGE_ID}, and a change either appends or patches."
        )

    def apply_change(change_id: int | str) -> bool:
        if change_id in append_ids:
            return table.append(
                change_id, appends.filter(col(CHANGE_ID) == change_id).drop(CHANGE_ID)
            )
        return table.patch(
            change_id, ID, patches.filter(col(CHANGE_ID) == change_id).drop(CHANGE_ID)
        )

    applied_ids = {
        str(change_id)
        for change_id in sorted(append_ids + patch_ids)
        if apply_change(change_id)
    }
    change_log = [
        (position, change_id, change_id in applied_ids)
        for position, change_id in enumerate(table.changes(), 1)
    ]
    return create_small_table(
        spark, change_log, f"position int, {CHANGE_ID} string, is_new boolean"
    )


@job
def merge_deal_patches(
    spark: SparkSession,
    deals_path: str,
    patches: DataFrame,
    change_id: str | None = None,
) -> DataFrame:
    """Merge cell-level patches into the deals table, and return all deals with their patch counts.

    An already committed ``change_id`` is a no-op. Without an id, the patches are skipped as a duplicate only
    if they match the table's latest change; if another change was committed since, they are merged again.
    """
    table = open_deals_table(spark, deals_path)
    if change_id is None:
        count, digest = patches.agg(
            F.count("*"), bit_xor(xxhash64(to_json(struct("*"))))
        ).first()
        committed_ids = table.changes()
        retry_id, next_id = (
            f"{len(committed_ids) + offset}-patches-{count}-{digest}"
            for offset in (0, 1)
        )
        change_id = retry_id if retry_id in committed_ids else next_id
    table.patch(change_id, ID, patches)
    patch_counts = patches.groupBy(ID).agg(F.count("*").cast("int").alias("n_patched"))
    return join_with_defaults(table.read(), patch_counts, ID, defaults={"n_patched": 0})


@job
def deal_history(spark: SparkSession, deals_path: str) -> DataFrame:
    """Return a snapshot of the deals table as of each change, for auditing."""
    table = open_deals_table(spark, deals_path)
    versions = [
        table.read(after=change_id).select(lit(change_id).alias(CHANGE_ID), "*")
        for change_id in table.changes()
    ]
    return union_all(
        versions
        or [create_small_table(spark, [], f"{CHANGE_ID} string, {SCHEMAS[TABLE]}")]
    )
