"""Quarantine rejected and invalid rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnlake.lake import Lake
from txnlake.operators.cleaning import clean, get_rejected_rows
from txnlake.operators.contracts import (
    STANDARD_CONTRACT,
    Contract,
    filter_conforming_rows,
    filter_violating_rows,
)
from txnlake.plans.process import store_rows
from txnlake.session import persisted


def quarantine_rejects(lake: Lake, raw: DataFrame) -> None:
    """Store the rows that cleaning drops from complete landing days, with rejection reasons."""
    # Rebalancing uses compressed size, so it would send large numbers of duplicates to one task.
    lake.rejects.write(get_rejected_rows(raw), "overwrite", rebalance=False)


def store_days_with_quarantine(
    lake: Lake,
    raw: DataFrame,
    days: Sequence[str],
    contract: Contract = STANDARD_CONTRACT,
) -> None:
    """Clean the given landing days, store the valid rows, and quarantine contract violations.

    The days are left pending, so `finalize_pending_days` or the next run publishes their metrics.
    """
    with persisted(clean(raw.filter(raw.ingest_dt.isin(*days)))) as clean_df:
        lake.quarantine.replace(
            filter_violating_rows(clean_df, contract), ingest_dt=days
        )
        store_rows(lake, filter_conforming_rows(clean_df, contract), days)
