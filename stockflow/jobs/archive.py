"""Move a closed year's documents from the live tables into the archive shards."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockflow.config import LIVE
from stockflow.functions.measures import sum_quantity
from stockflow.functions.times import timestamp_ntz_literal
from stockflow.operators.documents import HEADER_KEY, LINE_KEY, LOT_KEY, tag_as_archived
from stockflow.operators.joins import join_skewed
from stockflow.operators.sieve import semi_join_keys
from stockflow.session import run_concurrently
from stockflow.sinks.table import Table
from stockflow.sinks.writes import append_rows, delete_keys, upsert_rows
from stockflow.sources.schemas import DOCUMENT_IDS
from stockflow.sources.shards import ArchiveShards
from stockflow.storage import materialize, scratch_scope

INBOUND_DOCUMENTS = ("receipt_headers", "receipt_lines", "receipt_postings")
OUTBOUND_DOCUMENTS = ("dispatch_headers", "dispatch_lines", "picks", "lots")


@scratch_scope()
def archive_year(
    live: Mapping[str, Table], shards: ArchiveShards, sites: Sequence[str] = ()
) -> None:
    """Archive the documents created in `shards.year`, along with their lines and postings or picks.

    `live` contains the inbound tables, the outbound tables or both. The earliest archive year also
    includes all older documents. Lots referenced by archived picks are copied but not deleted, as they
    may be picked again. A table's first write for the year registers all `sites`, even those with empty shards.

    Rows are upserted by id across all of the year's shards. All archive writes finish before any live
    row is deleted, and child rows are deleted before their parents. The job can therefore be
    interrupted at any point and resumed by rerunning it.
    """
    year_filter = col("created_at") < timestamp_ntz_literal(date(shards.year + 1, 1, 1))
    if any(year < shards.year for year in shards.years_on_record()):
        year_filter &= col("created_at") >= timestamp_ntz_literal(
            date(shards.year, 1, 1)
        )

    to_archive, pending_deletes = {}, []
    for headers, lines, movements, *_ in (
        group for group in (INBOUND_DOCUMENTS, OUTBOUND_DOCUMENTS) if group[0] in live
    ):
        to_archive[headers] = (
            live[headers]
            .read()
            .filter(f"store = '{LIVE}' AND site IS NOT NULL")
            .filter(year_filter)
        )
        header_keys = to_archive[headers].select(*HEADER_KEY)
        to_archive[lines] = materialize(
            semi_join_keys(live[lines].read(), header_keys), "closed-lines"
        )
        line_keys = to_archive[lines].select(*LINE_KEY)
        to_archive[movements] = semi_join_keys(live[movements].read(), line_keys)
        pending_deletes += [
            (line_keys, movements),
            (header_keys, lines),
            (header_keys, headers),
        ]
    if "picks" in to_archive:
        lot_keys = to_archive["picks"].select(*LOT_KEY).distinct()
        to_archive["lots"] = join_skewed(
            live["lots"].read(), lot_keys, LOT_KEY, "left_semi"
        )

    @scratch_scope()
    def copy_to_shards(name: str) -> None:
        archived = tag_as_archived(to_archive[name]).withColumn(
            "shard_site", col("site")
        )
        table = shards.table(name)
        if not table.snapshot().version:
            append_rows(archived, table, {"sites": list(sites)})
        elif not archived.isEmpty():
            upsert_rows(archived, table, [DOCUMENT_IDS[name]])

    run_concurrently(shards.spark, copy_to_shards, to_archive)
    for keys, name in pending_deletes:
        delete_keys(keys, live[name])


def summarize_stores(live: Mapping[str, Table], shards: ArchiveShards) -> DataFrame:
    """Return row counts and total quantity per table, store and shard, to verify that archiving lost no data."""
    dfs = [
        table.read().selectExpr(f"'{name}' AS table_name", "*")
        for name, live_table in live.items()
        for table in (live_table, shards.table(name))
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy("table_name", "store", "shard_site").agg(
        expr("count(*) AS row_count"), sum_quantity("qty").alias("qty")
    )
