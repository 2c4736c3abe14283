"""Query entry points that track batch plan changes in a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import snapshots
from stockflow.replanning import edits, history
from stockflow.replanning.edits import OFFICE, PLAN_KEY, PLANT
from stockflow.sinks.writes import append_rows
from stockflow.sources.warehouse import Warehouse
from stockflow.storage import scratch_path


def upsert_batch_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch plan, upsert the plant's edits followed by all others, and return the resulting plan."""
    warehouse = Warehouse.open(spark, data_dir)
    table = edits.plan_table(spark, scratch_path(spark, "batch-plan"))
    append_rows(edits.initial_state(edits.base_plan(warehouse["batches"])), table)
    edits.merge_edits(warehouse["batch_edits"].filter(f"side = '{PLANT}'"), table)
    edits.merge_edits(warehouse["batch_edits"].filter(f"side != '{PLANT}'"), table)
    return edits.current_plan(table.read())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted, updated and deleted by applying the edits to the batch plan."""
    return history.pending_changes(Warehouse.open(spark, data_dir))


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way merge the plant and office plan snapshots. The plant takes precedence on conflicts."""
    warehouse = Warehouse.open(spark, data_dir)
    base = edits.base_plan(warehouse["batches"])
    plant_plan = edits.apply_edits(
        base, warehouse["batch_edits"].filter(f"side = '{PLANT}'")
    )
    office_plan = edits.apply_edits(
        base, warehouse["batch_edits"].filter(f"side = '{OFFICE}'")
    )
    return snapshots.merge_snapshots(base, plant_plan, office_plan, PLAN_KEY)


def batch_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change feed to numbered versions with validity periods for point-in-time plan lookups."""
    return history.plan_versions(Warehouse.open(spark, data_dir)["batch_edits"])


def cutoff_crossing_replans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches replanned across the cutoff, whose output a refresh would double-count or lose."""
    return history.replans_across_cutoff(Warehouse.open(spark, data_dir))


def retroactive_replans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits that move a batch out of its plan month after its first receipt, with each edit's source."""
    return history.replans_after_receipt(Warehouse.open(spark, data_dir))
