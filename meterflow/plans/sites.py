"""Queries on the site registry and the routes derived from it."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.site_registry import (
    RegistryVersions,
    route_table,
    sync_routes,
    update_registry,
)
from meterflow.operators.control_documents import (
    parse_registries,
    parse_requests,
    explode_registry_sites,
    extract_rule_names,
    extract_site_patches,
)
from meterflow.operators.sites import resolve_gateways, build_tier_history
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table
from meterflow.sources.reports import split_and_write_rejects


def site_registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved registry documents into a table of sites, quarantining malformed documents."""
    registries_df = parse_registries(read_table(spark, data_dir, "config_documents"))
    return explode_registry_sites(
        split_and_write_rejects(
            registries_df,
            new_workspace_path(spark, "site_registry_scan"),
            "broken registry documents",
        )
    )


def site_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update requests to the site registry and save its new version."""
    return (
        build_updated_registry(
            spark, data_dir, new_workspace_path(spark, "site_registry_update")
        )
        .read()
        .drop("site_order")
    )


def site_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each site's tier and enabled state as validity periods (SCD Type 2)."""
    patches_df = extract_site_patches(
        parse_requests(read_table(spark, data_dir, "config_documents"))
    )
    return build_tier_history(read_table(spark, data_dir, "sites"), patches_df)


def site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every gateway in the lake to its site, transformer and owner, with defaults for unknown gateways."""
    return resolve_gateways(
        *(
            read_table(spark, data_dir, name)
            for name in ("lake_readings", "sites", "gateways")
        )
    )


def route_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and delete routes so that exactly the enabled critical sites are streamed."""
    rules_df = extract_rule_names(read_table(spark, data_dir, "config_documents"))
    routes = route_table(spark, new_workspace_path(spark, "route_sync"))
    return sync_routes(read_table(spark, data_dir, "sites"), rules_df, routes)


def build_updated_registry(
    spark: SparkSession, data_dir: str, folder: str
) -> RegistryVersions:
    """Initialise a registry in ``folder`` from the sites in ``data_dir``, then apply the update requests."""
    registry = RegistryVersions(spark, folder).initialise(
        read_table(spark, data_dir, "sites")
    )
    update_registry(read_table(spark, data_dir, "config_documents"), folder)
    return registry
