"""Provider changes applied to the provider dimension, in place (type 1) or as history (type 2).

``provider_updates`` holds full images of a provider at ``changed_at``.  Exact
replays and several images at the same instant are resolved first: per
(provider, changed_at) the image sorting last by its attributes, NULLs
first, wins.  That is a grouped ``max`` over a struct, reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import dense_keys

ATTRIBUTES = ("first_name", "last_name", "credential", "specialty_id", "department_id")


def resolved_images(provider_updates: DataFrame) -> DataFrame:
    """One image per (provider_id, changed_at)."""
    picked = provider_updates.groupBy("provider_id", "changed_at").agg(F.max(F.struct(*ATTRIBUTES)).alias("_v"))
    return picked.select("provider_id", "changed_at", *[F.col(f"_v.{a}").alias(a) for a in ATTRIBUTES])


def latest_images(provider_updates: DataFrame) -> DataFrame:
    """The newest image of each provider (ties as in ``resolved_images``)."""
    picked = provider_updates.groupBy("provider_id").agg(F.max(F.struct("changed_at", *ATTRIBUTES)).alias("_v"))
    return picked.select("provider_id", *[F.col(f"_v.{a}").alias(a) for a in ("changed_at", *ATTRIBUTES)])


def scd1_merge(dim_provider: DataFrame, provider_updates: DataFrame) -> DataFrame:
    """Overwrite each provider's attributes with its newest image, keeping surrogate keys.

    The image wins column by column, a NULL included.  Providers known only
    from the updates get keys after the current maximum, dense in provider_id
    order.  Applying the same updates again changes nothing.
    """
    latest = latest_images(provider_updates).withColumn("_img", F.lit(True))
    merged = dim_provider.withColumn("_dim", F.lit(True)).join(
        latest.select("provider_id", "_img", *[F.col(a).alias(f"_new_{a}") for a in ATTRIBUTES]), "provider_id", "full"
    )
    chosen = merged.select(
        "provider_key",
        "provider_id",
        *[F.when(F.col("_img"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
    )
    existing = chosen.where(F.col("provider_key").isNotNull())
    new = chosen.where(F.col("provider_key").isNull()).drop("provider_key")
    top = dim_provider.agg(F.coalesce(F.max("provider_key"), F.lit(0)).alias("_top"))
    numbered = (
        dense_keys(new, "provider_id", "_k")
        .crossJoin(F.broadcast(top))
        .withColumn("provider_key", (F.col("_top") + F.col("_k")).cast("long"))
    )
    return existing.unionByName(numbered.select(*existing.columns)).select(
        "provider_key", "provider_id", *ATTRIBUTES
    )


def _same_attributes(prev_prefix: str) -> F.Column:
    cond = F.lit(True)
    for a in ATTRIBUTES:
        cond = cond & F.col(a).eqNullSafe(F.col(f"{prev_prefix}{a}"))
    return cond


def scd2_versions(providers: DataFrame, provider_updates: DataFrame) -> DataFrame:
    """Versions of provider attributes with half-open validity [valid_from, valid_to), without keys.

    The source row is the first version, valid since always (valid_from
    NULL).  Taking images in changed_at order, an image that differs from
    the current version in any attribute (NULL equal to NULL) closes it and
    opens a new one; an unchanged image or a replay adds nothing.  Because
    the current version always carries the previous image's attributes, an
    image is compared with the one before it.  A provider missing from
    ``providers`` starts at its first image.
    """
    base = providers.select("provider_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), *ATTRIBUTES)
    rows = base.unionByName(resolved_images(provider_updates))
    order = Window.partitionBy("provider_id").orderBy(F.col("changed_at").asc_nulls_first())
    with_prev = rows.select(
        "*",
        F.row_number().over(order).alias("_pos"),
        *[F.lag(a).over(order).alias(f"_prev_{a}") for a in ATTRIBUTES],
    )
    kept = with_prev.where((F.col("_pos") == 1) | ~_same_attributes("_prev_"))
    versions = kept.select(
        "provider_id",
        *ATTRIBUTES,
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def scd2_history(providers: DataFrame, provider_updates: DataFrame) -> DataFrame:
    """The type-2 provider dimension: versions plus a unique version_key.

    version_key numbers versions densely in (provider_id, valid_from) order.
    """
    versions = scd2_versions(providers, provider_updates)
    keyed = dense_keys(versions.withColumn("_vk", F.col("provider_id")), "_vk", "version_key", order_extra=["valid_from"])
    return keyed.select("version_key", "provider_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current")
