"""Shards that are equal in bytes, tokens and rows at once.

Equal texts form a group.  Groups are first gathered into parcels: small groups
share one by a hash, a large group has its own, cut into parts by document id.
The number of parcels depends on the number of shards only, so their sums fit the
driver at any size.  There the parcels are packed: largest first, each into the
shard with room for it where the product of its size and the free room is
highest.  A group that alone exceeds a shard is spread by its parts; any other
group stays in one shard.  Documents are then numbered inside each shard.

A null text has no bytes and no tokens, and all null texts are one group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.tables import stored

_MEASURES = ("size", "tokens", "rows")


def pack_parcels(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel; ``sizes``: one row a parcel, one column a measure."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (room + 1e-12 >= share[i]).all(axis=1)
        gain = room @ share[i]
        if not fits.any():  # the last parcels: the shard that is left with most room
            gain, fits = (room - share[i]).min(axis=1), np.ones(shards, bool)
        out[i] = np.argmax(np.where(fits, gain, -np.inf))
        room[out[i]] -= share[i]
    return out


def shard_documents(docs: DataFrame, shards: int, parcels_per_shard: int = 128) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard.

    ``size`` is the UTF-8 length of the text plus 16.  Other columns are kept,
    except those of these four names, which are replaced.
    """
    made = ("size", "text_crc32", "shard", "slot")
    docs = docs.drop(*made)
    text = F.coalesce("text", F.lit(""))
    measured = docs.withColumns({
        "size": (F.octet_length(text) + 16).cast("long"), "text_crc32": F.crc32(text),
        "_tokens": F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+")).cast("long"),
        "_group": F.xxhash64(text, F.octet_length(text)), "_spread": F.xxhash64("doc_id", F.lit("part")),
    })
    measured = stored(measured, "sharding")
    sums = [F.sum("size").alias("size"), F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")]
    total = measured.agg(*sums).first()
    if not total["rows"]:
        return measured.select(*docs.columns, "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    parcels = shards * parcels_per_shard
    share = lambda: F.greatest(*(F.col(m) / max(total[m] or 0, 1) for m in _MEASURES))
    # at most three groups a parcel can be this large: one for each measure
    large = measured.groupBy("_group").agg(*sums).select("_group", F.ceil(share() * parcels).alias("_parts")).filter("_parts > 1")
    large = F.broadcast(stored(large, "sharding"))
    parcel = F.when(F.col("_parts").isNull(), F.pmod("_group", F.lit(parcels)))
    placed = measured.join(large, "_group", "left").withColumns({
        "_parcel": F.coalesce(parcel, F.col("_group")),
        "_part": F.when(F.col("_parts").isNull(), 0).otherwise(1 + F.pmod("_spread", "_parts")).cast("long"),
    })
    found = placed.groupBy("_parcel", "_part").agg(*sums).orderBy("_parcel", "_part").toPandas()
    whole = found.assign(large=found["_part"] > 0).groupby(["_parcel", "large"], as_index=False)[list(_MEASURES)].sum()
    limit = np.array([max(total[m] or 0, 1) / shards for m in _MEASURES])
    whole["spread"] = whole["large"] & (whole[list(_MEASURES)].to_numpy() > limit).any(axis=1)
    found = found.assign(large=found["_part"] > 0).merge(whole[["_parcel", "large", "spread"]], on=["_parcel", "large"])
    found["unit"] = found.groupby(["_parcel", "large", np.where(found["spread"], found["_part"], 0)], sort=False).ngroup()
    units = found.groupby("unit")[list(_MEASURES)].sum().sort_index()
    found["shard"] = pack_parcels(units.to_numpy(np.float64), shards)[found["unit"]]
    found["first"] = found.groupby("shard")["rows"].cumsum() - found["rows"]
    table = docs.sparkSession.createDataFrame(
        found[["_parcel", "_part", "shard", "first"]], "_parcel long, _part long, shard int, first long")
    place = F.row_number().over(Window.partitionBy("_parcel", "_part").orderBy("_group", "doc_id", "_spread"))
    return placed.withColumn("_place", place).join(F.broadcast(table), ["_parcel", "_part"]).select(
        *docs.columns, "size", "text_crc32", "shard", (F.col("first") + F.col("_place") - 1).alias("slot"))
