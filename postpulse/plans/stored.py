"""Jobs over what other jobs have stored: the streaming job's published windows
and the archive that the publishing job writes.

``results`` is a ledger of window results (``snapshots`` below the streaming
job's ``out``), ``archive`` the publishing job's archive (``archive`` below its
``out``).  Nothing here reads the messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.operators import batch, reconcile
from postpulse.operators.repair import repair_windows
from postpulse.schema import POST_FIELDS, WINDOW_RESULT
from postpulse.sources.archive import PostArchive
from postpulse.sources.ledger import BatchLedger
from postpulse.sources.tables import with_event_time

REPAIRED = T.StructType([*WINDOW_RESULT.fields, T.StructField("source", T.StringType())])


def compare_stored(results: BatchLedger, archive: PostArchive, accounts: DataFrame, mode: str = "reference") -> DataFrame:
    """The newest published windows of the accounts' teams against the archive."""
    windows = reconcile.account_windows(results.read_latest(), accounts)
    return reconcile.compare_windows(windows, with_event_time(archive.posts()), mode=mode)


def archived_in_range(archive: PostArchive, team: str, start: str, end: str) -> DataFrame:
    """One team's archived posts in an inclusive whole-second range; only that
    team's folders of those days are opened, and of their files the row groups of that time."""
    posts = with_event_time(archive.read(team, between=(start, end)))
    return batch.posts_in_range(posts, team, start, end).select(*POST_FIELDS, "event_time")


def repair_outage(results: BatchLedger, repaired: BatchLedger, archive: PostArchive, begin: str, end: str) -> DataFrame:
    """Publish the newest ``results`` to ``repaired`` (rows as in ``REPAIRED``) with the
    windows of an outage taken from the archive, and return them.

    They are published as one batch, so readers see the result before or after
    the repair.  To mend several outages, pass ``repaired`` as ``results`` too.
    """
    repaired.write(repair_windows(results.read_latest(), with_event_time(archive.read()), begin, end))
    return repaired.read_latest()
