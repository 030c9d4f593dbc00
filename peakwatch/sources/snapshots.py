"""Landing of server-list responses: one delivery per poll, decoded lists.

A poll is ``(appid, map, polled_at)``. Deliveries can be stored twice or land
again later under a new id; the earliest-landed delivery is the one used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions.payload import with_payload_checks

POLL_KEY = ["appid", "map", "polled_at"]
LANDING_ORDER = ["received_at", "snapshot_id"]

DELIVERY_COLUMNS = ["snapshot_id", "appid", "map", "polled_at", "received_at", "payload"]
OBSERVATION_COLUMNS = ["snapshot_id", "appid", "map", "polled_at", "pos", "name", "players"]
REJECT_COLUMNS = ["snapshot_id", "appid", "map", "polled_at", "raw", "reason"]


def first_landed(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per poll: earliest ``received_at``, then smallest id.

    Rows stored twice are identical, so either copy may be kept. The window
    is planned as a per-partition top-1 before the shuffle, so at most one
    row per poll and input partition moves.
    """
    key = key or POLL_KEY
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in LANDING_ORDER])
    return (df.withColumn("_landing_rank", F.row_number().over(w))
              .where(F.col("_landing_rank") == 1)
              .drop("_landing_rank"))


def snapshot_dedupe(snapshots: DataFrame) -> DataFrame:
    """One kept delivery per poll, its columns unchanged."""
    return first_landed(snapshots.select(*DELIVERY_COLUMNS))


def decoded_deliveries(snapshots: DataFrame) -> DataFrame:
    """Every delivery with ``reason`` (NULL when valid), typed ``servers`` and the payload if broken.

    A condition on ``reason`` decodes the payloads again, unless the rows are shuffled or stored first.
    """
    checked = with_payload_checks(snapshots.select(*DELIVERY_COLUMNS))
    return checked.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def checked_deliveries(snapshots: DataFrame) -> DataFrame:
    """The kept delivery of each poll with ``reason`` (NULL when valid) and typed ``servers``.

    Payloads are decoded in the task that reads them; only the text of broken ones,
    which the rejects show, moves on to the choice of the kept delivery.
    """
    return first_landed(decoded_deliveries(snapshots))


def explode_servers(checked: DataFrame) -> DataFrame:
    """One row per listed server of each valid delivery, list order kept.

    An empty list gives one row with ``pos``, ``name`` and ``players`` NULL.
    """
    return (checked.where(F.col("reason").isNull())
                   .select("snapshot_id", "appid", "map", "polled_at",
                           F.posexplode_outer("servers").alias("pos", "server"))
                   .select("snapshot_id", "appid", "map", "polled_at",
                           F.col("pos").cast("int").alias("pos"),
                           F.col("server.name").alias("name"),
                           F.col("server.players").alias("players")))


def snapshot_decode(snapshots: DataFrame) -> DataFrame:
    """Observations of every valid kept delivery (see :func:`explode_servers`)."""
    return explode_servers(checked_deliveries(snapshots))


def rejects_of(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull())
                   .select("snapshot_id", "appid", "map", "polled_at",
                           F.col("payload").alias("raw"), "reason"))


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Kept deliveries that cannot be decoded, with the first failing reason."""
    return rejects_of(checked_deliveries(snapshots))
