"""Site registry operations. A site's tier sets how it reports: critical sites stream, the others only send files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.numbers import finite_or_zero
from meterflow.functions.serials import serial_from_path
from meterflow.operators.columns import union_by_name
from meterflow.operators.dedupe import keep_first
from meterflow.operators.series import with_lag_lead
from meterflow.session import checkpoint_dataframe

CRITICAL = "CRITICAL"
NON_CRITICAL = "NON_CRITICAL"


def site_defaults() -> dict[str, Column]:
    """Return the default site fields for an unregistered gateway, which is treated as critical and enabled."""
    return {
        "asset_id": F.concat(F.lit("C"), F.right("gateway_serial", F.lit(3))),
        "tier": F.lit(CRITICAL),
        "enabled": F.lit(True),
    }


def is_active_in_tier(tier: str) -> Column:
    """Return a non-null predicate that is true for sites that have exactly this tier and are not disabled."""
    return F.col("tier").eqNullSafe(tier) & F.coalesce("enabled", F.lit(True))


def with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``listed`` and the site fields. Nulls get defaults, except for the ``asset_id`` of a registered site."""
    defaults = site_defaults()
    joined = df.join(
        sites.select("gateway_serial", F.lit(True).alias("listed"), *defaults),
        "gateway_serial",
        "left",
    )
    return joined.withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "asset_id": F.when(F.col("listed"), F.col("asset_id")).otherwise(
                defaults["asset_id"]
            ),
            "tier": F.coalesce("tier", defaults["tier"]),
            "enabled": F.coalesce("enabled", defaults["enabled"]),
        }
    )


def resolve_gateways(
    readings: DataFrame, sites: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Return each gateway that has readings, with its reading count, site, transformer and company."""
    counts = (
        readings.filter("gateway_serial is not null")
        .groupBy("gateway_serial")
        .agg(F.count("*").alias("readings"))
    )
    assets = gateways.select(
        "gateway_serial", "asset_name", "company_id", "transformer_capacity"
    )
    resolved = with_site(counts, sites).join(assets, "gateway_serial", "left")
    return resolved.withColumn(
        "transformer_capacity", finite_or_zero("transformer_capacity")
    )


def tag_files(files: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the files tagged with their gateway serial and site tier, and the rejects whose path has no serial."""
    parsed = files.select(
        "file_path", serial_from_path(F.col("file_path")).alias("gateway_serial")
    )
    tagged = with_site(parsed.filter("gateway_serial is not null"), sites)
    return (
        tagged.select(
            "file_path", "gateway_serial", "listed", F.col("tier").alias("site_tier")
        ),
        parsed.filter("gateway_serial is null").select(
            "file_path", F.lit("no_serial").alias("reject_reason")
        ),
    )


def match_file_names(file_names: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each ``file_name`` to the first site, in registry order, whose serial it contains.

    A cross join of names and sites would be quadratic. Serials have few distinct lengths and first characters, so
    each name is exploded into a small set of candidate substrings, which are then equi-joined to the sites.
    """
    lengths, first_chars = sites.agg(
        F.collect_set(F.length("gateway_serial")),
        F.collect_set(F.left("gateway_serial", F.lit(1))),
    ).first()
    name = F.col("file_name")
    starts = F.filter(
        F.sequence(F.lit(1), F.length(name) + 1),
        lambda pos: name.substr(pos, F.lit(1)).isin(first_chars),
    )
    sizes = F.lit(lengths).cast("array<int>")
    substrings = F.flatten(
        F.transform(
            starts, lambda pos: F.transform(sizes, lambda size: name.substr(pos, size))
        )
    )
    candidates = file_names.select(
        "file_name", F.explode(F.array_distinct(substrings)).alias("gateway_serial")
    )
    matches = candidates.join(
        sites.select("gateway_serial", "site_order"), "gateway_serial"
    )
    first_matches = keep_first(
        matches, ["file_name"], [F.asc_nulls_last("site_order"), "gateway_serial"]
    )
    return first_matches.select("file_name", "gateway_serial")


def apply_patches(sites: DataFrame, patches: DataFrame) -> DataFrame:
    """Upsert patches into the site registry, taking the latest non-null value of each field.

    New sites start from the defaults and are flagged ``is_new``. They follow all existing sites, ordered by their
    first patch.
    """
    defaults = site_defaults()
    patch_order = F.struct("saved_at", "doc_id")
    latest = patches.groupBy("gateway_serial").agg(
        F.min(patch_order).alias("first_asked"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), patch_order)).alias(
                f"patched_{name}"
            )
            for name in defaults
        ),
    )
    (max_site_order,) = sites.agg(F.max("site_order")).first()
    unlisted = latest.join(sites, "gateway_serial", "left_anti").orderBy(
        "first_asked", "gateway_serial"
    )
    site_order = F.monotonically_increasing_id() + (max_site_order or 0) + 1
    new_sites = unlisted.withColumns(
        {"site_order": site_order, "is_new": F.lit(True), **defaults}
    )
    existing_sites = sites.join(latest, "gateway_serial", "left").withColumn(
        "is_new", F.lit(False)
    )
    patched_cols = (
        F.coalesce(f"patched_{name}", name).alias(name) for name in defaults
    )
    return union_by_name([existing_sites, new_sites]).select(
        "gateway_serial", "site_order", *patched_cols, "is_new"
    )


def with_site_as_of(df: DataFrame, periods: DataFrame, time_col: str) -> DataFrame:
    """Add ``listed``, ``tier`` and ``enabled`` with a point-in-time join to the periods from ``build_tier_history``."""
    history = periods.select(
        F.col("gateway_serial").alias("site"),
        "tier",
        "enabled",
        "valid_from",
        "valid_to",
    )
    condition = f"site = gateway_serial AND (valid_from <= {time_col}) IS NOT FALSE AND ({time_col} < valid_to) IS NOT FALSE"
    joined = df.join(history, F.expr(condition), "left")
    return joined.select(
        *df.columns, F.col("site").isNotNull().alias("listed"), "tier", "enabled"
    )


def build_tier_history(sites: DataFrame, patches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each site's tier and enabled state, with the patch that started each period."""
    key = ["gateway_serial"]
    listed = (
        sites.select(*key, "tier", "enabled")
        .fillna({"enabled": True})
        .withColumn("listed", F.lit(True))
    )
    events = union_by_name(
        [listed, patches.select(*key, "tier", "enabled", "saved_at", "doc_id")]
    )
    min_time_sentinel = -(2**62)
    events = checkpoint_dataframe(
        events.withColumn(
            "t", F.coalesce(F.unix_micros("saved_at"), F.lit(min_time_sentinel))
        )
    )

    states = with_lag_lead(
        events, key, "t", ties=["doc_id"], previous=["t", "tier", "enabled", "listed"]
    )
    was_unlisted = F.coalesce("listed", "previous_listed").isNull()
    old_tier = F.coalesce("previous_tier", F.when(was_unlisted, CRITICAL))
    old_enabled = F.coalesce("previous_enabled", F.lit(True))
    tier = F.coalesce("tier", old_tier)
    enabled = F.coalesce("enabled", old_enabled)
    changes = states.filter(
        F.col("previous_t").isNull()
        | ~tier.eqNullSafe(old_tier)
        | (enabled != old_enabled)
    ).select(
        *key, "t", "saved_at", "doc_id", tier.alias("tier"), enabled.alias("enabled")
    )

    periods = with_lag_lead(
        checkpoint_dataframe(changes),
        key,
        "t",
        ties=["doc_id"],
        following=["t"],
        position="period_no",
    )
    return periods.select(
        *key,
        F.col("period_no").cast("int"),
        "tier",
        "enabled",
        F.col("saved_at").alias("valid_from"),
        F.timestamp_micros("next_t").alias("valid_to"),
        "doc_id",
    )
