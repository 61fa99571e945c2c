"""Bronze to silver: clean each batch and insert new records. Existing rows are never updated."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.cleaning.lookups import Lookup
from farehouse.cleaning.refine import (
    OUTLIER_MEASURES,
    prepare_valid_trips,
    refine_batches,
    refine_trips,
)
from farehouse.functions.times import as_instant
from farehouse.operators.columns import derive
from farehouse.operators.copies import subtract_copies
from farehouse.operators.merge import insert_new
from farehouse.operators.outliers import (
    Fence,
    fit_fences,
    fit_fences_by_batch,
    within_fences,
)
from farehouse.operators.sieve import BloomFilter, find_differing_fingerprints
from farehouse.schemas import BIGINT, FILE_MONTH, TIMESTAMP, columns
from farehouse.sources.changes import IS_INSERT, latest_version_subquery, read_changes
from farehouse.sources.lineage import add_modified_timestamp
from farehouse.sources.scratch import materialized
from farehouse.sources.table import Table, TableSpec

# Checkpoint table with one row per ``catch_up`` run, recording the latest version it completed.
FINISHED_VERSIONS = TableSpec(columns(commit_version=BIGINT, finished_on=TIMESTAMP))


def merge_trips(
    silver: Table, bronze: DataFrame, relative_error: float = 0.0
) -> list[Fence]:
    """Refine one batch, insert trips with new keys into silver, and return the outlier fences.

    The fences are computed from this batch alone, before deduplicating against silver.
    """
    valid_df = prepare_valid_trips(bronze, _get_lineage_columns(silver))
    fences = fit_fences(valid_df, OUTLIER_MEASURES, relative_error=relative_error)
    insert_new(silver, add_modified_timestamp(valid_df.where(within_fences(fences))))
    return fences


def merge_batches(
    silver: Table, bronze: DataFrame, batch: str, relative_error: float = 0.0
) -> None:
    """Merge each batch in turn, as in ``merge_trips``. ``batch`` is the batch ID SQL expression."""
    valid_df = prepare_valid_trips(bronze, _get_lineage_columns(silver))
    fences_by_batch = fit_fences_by_batch(
        valid_df, OUTLIER_MEASURES, batch, relative_error=relative_error
    )
    for batch_id, fences in fences_by_batch.items():
        batch_df = valid_df.where(f"{batch} = {batch_id:d}")
        insert_new(
            silver, add_modified_timestamp(batch_df.where(within_fences(fences)))
        )


def resume_trip_merges(
    silver: Table, bronze: DataFrame, batch: str, relative_error: float = 0.0
) -> None:
    """Resume interrupted merges of the batches identified by the SQL expression ``batch``.

    A plain retry would match a batch against its own partial output and skip the remaining
    duplicates of those trips. Instead, subtract the rows already written and deduplicate against
    other batches only.
    """
    for batch_id, batch_df in iter_batches(bronze, batch):
        refined_df = refine_trips(
            batch_df, _get_lineage_columns(silver), relative_error
        )
        batch_filter = f"{batch} = {batch_id}"
        written_df = silver.read().where(batch_filter).drop("modified_on")
        bloom_filter = BloomFilter.of(
            find_differing_fingerprints(
                refined_df, written_df, silver.spec.key, left_only=True
            )
        )
        refined_df, written_df = (
            bloom_filter.catch(df, silver.spec.key) for df in (refined_df, written_df)
        )
        with materialized(
            subtract_copies(refined_df, written_df, FILE_MONTH)
        ) as missing_df:
            insert_new(
                silver,
                add_modified_timestamp(missing_df),
                against=f"NOT ({batch_filter})",
            )


def merge_lookup(silver: Table, lookup: Lookup, bronze: DataFrame) -> None:
    """Insert new codes from one lookup edition into silver, ignoring label changes.

    Unparseable codes never match on key, so reruns identify those rows by their source position.
    """
    new_df = bronze.join(
        silver.read(), ["edition", "file_name", "line_no"], "left_anti"
    )
    insert_new(silver, add_modified_timestamp(lookup.standardize(new_df)))


def merge_latest_version(silver: Table, feed: DataFrame) -> None:
    """Merge the inserts from the latest version of a bronze change feed as one batch.

    Silver must have a ``commit_version`` column so a retry can find rows written by a failed run.
    """
    latest_df = get_inserted_rows(read_changes(feed))
    if (
        silver.read()
        .where(col("commit_version") == latest_version_subquery(feed))
        .isEmpty()
    ):
        merge_trips(silver, latest_df)
    else:
        resume_trip_merges(silver, latest_df, "commit_version")


def catch_up(silver: Table, finished: Table, feed: DataFrame) -> None:
    """Merge all bronze change feed versions after the checkpoint recorded in ``finished``.

    Equivalent to merging each version as a separate batch, oldest first, but the number of Spark
    jobs does not grow with the backlog. The checkpoint is written last, so the next run completes
    any partial writes from a failed run.
    """
    checkpoint_version = finished.read().selectExpr("max(commit_version)").first()[0]
    pending_df = (
        feed
        if checkpoint_version is None
        else read_changes(feed, after=checkpoint_version)
    )
    min_version, max_version = pending_df.selectExpr(
        "min(commit_version)", "max(commit_version)"
    ).first()
    if max_version is None:
        return
    backlog_df = get_inserted_rows(
        pending_df.where(f"commit_version <= {max_version:d}")
    )
    if not silver.read().where(f"commit_version >= {min_version:d}").isEmpty():
        resume_trip_merges(silver, backlog_df, "commit_version")
    elif min_version == max_version:
        merge_trips(silver, backlog_df)
    else:
        refined_df = refine_batches(
            backlog_df, ["commit_version"], _get_lineage_columns(silver)
        )
        insert_new(silver, add_modified_timestamp(refined_df), batch="commit_version")
    checkpoint_sql = (
        "SELECT :newest AS commit_version, current_timestamp() AS finished_on"
    )
    finished.append(finished.spark.sql(checkpoint_sql, args={"newest": max_version}))


def get_inserted_rows(feed: DataFrame) -> DataFrame:
    """Return the inserts from a change feed as bronze rows."""
    return derive(feed.where(IS_INSERT), {"created_on": as_instant("created_on")})


def iter_batches(df: DataFrame, batch_expr: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield (batch ID, DataFrame) pairs in ascending order of the SQL expression ``batch_expr``."""
    for (batch_id,) in sorted(df.selectExpr(batch_expr).distinct().collect()):
        yield batch_id, df.where(f"{batch_expr} = {batch_id:d}")


def _get_lineage_columns(silver: Table) -> list[str]:
    return [
        name
        for name in ("created_on", "commit_version")
        if name in silver.spec.schema.names
    ]
