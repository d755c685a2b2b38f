"""Parsers for the fleet's JSON control documents: registry snapshots, update requests and pages of routing rules.

Any field may be missing or null. A document is rejected as ``broken`` if it is invalid JSON or a field has the wrong
type. Broken documents contribute no data and do not raise errors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import from_iso_text
from meterflow.functions.expressions import let
from meterflow.functions.payloads import (
    is_missing_or_null,
    items,
    json_boolean,
    json_string,
    members,
    parse_json,
)
from meterflow.operators.columns import with_columns_computed_once

UPDATE_ACTION = "update_sites"

_Reader = Callable[[Column], Column]


def parse_registries(documents: DataFrame) -> DataFrame:
    """Parse each registry document into its version, update time and ``sites``, or set its ``reject_reason``."""
    reader = _object_reader(
        version=json_string, last_updated=lambda value: value, sites=_read_sites
    )
    return _parse_documents(documents, "registry", reader).select(
        *documents.columns,
        "reject_reason",
        F.col("content.version").alias("registry_version"),
        from_iso_text(json_string(F.col("content.last_updated"))).alias("last_updated"),
        "content.sites",
    )


def explode_registry_sites(registries: DataFrame) -> DataFrame:
    """Return one row per parsed registry and site. ``enabled`` defaults to true."""
    sites = registries.select(
        "doc_id", "registry_version", "last_updated", F.explode("sites")
    )
    return sites.select(
        "doc_id",
        F.col("key").alias("gateway_serial"),
        "registry_version",
        "last_updated",
        "value.asset_id",
        "value.tier",
        F.coalesce("value.enabled", F.lit(True)).alias("enabled"),
    )


def parse_requests(documents: DataFrame) -> DataFrame:
    """Parse each request's ``updates``, rejecting invalid requests as ``broken``, ``other_action`` or ``no_updates``."""
    parsed = _parse_documents(
        documents, "request", _object_reader(action=json_string, updates=_read_sites)
    )
    validation_error = F.when(
        ~F.col("content.action").eqNullSafe(UPDATE_ACTION), "other_action"
    ).when(F.coalesce(F.size("content.updates"), F.lit(0)) <= 0, "no_updates")
    reject_reason = F.coalesce("reject_reason", validation_error)
    return parsed.select(
        *documents.columns, reject_reason.alias("reject_reason"), "content.updates"
    )


def extract_site_patches(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and site. A null field leaves the site's current value unchanged."""
    patches = requests.filter("reject_reason is null").select(
        "saved_at", "doc_id", F.explode("updates")
    )
    return patches.select(
        F.col("key").alias("gateway_serial"), "saved_at", "doc_id", "value.*"
    )


def extract_rule_names(documents: DataFrame) -> DataFrame:
    """Return the distinct ``rule_name`` values from valid pages of routing rules."""
    pages = _parse_documents(documents, "routes", _object_reader(rules=_read_rules))
    return (
        pages.select(F.explode("content.rules.ruleName").alias("rule_name"))
        .dropna()
        .distinct()
    )


def _parse_documents(documents: DataFrame, kind: str, reader: _Reader) -> DataFrame:
    parsed = with_columns_computed_once(
        documents.filter(F.col("doc_kind") == kind),
        content=reader(parse_json(F.col("body"))),
    )
    return parsed.withColumn(
        "reject_reason", F.when(F.col("content").isNull(), "broken")
    )


def _object_reader(**readers: _Reader) -> _Reader:
    """Build a reader for JSON objects with the given fields. Like all readers, it returns null on a type mismatch."""

    def read_fields(member_map: Column) -> Column:
        is_valid, fields = member_map.isNotNull(), []
        for name, reader in readers.items():
            member = F.try_element_at(member_map, F.lit(name))
            value = reader(member)
            is_valid &= is_missing_or_null(member) | value.isNotNull()
            fields.append(value.alias(name))
        return F.when(is_valid, F.struct(*fields))

    return lambda value: let(members(value), read_fields)


def _has_no_nulls(values: Column) -> Column:
    return F.forall(values, lambda value: value.isNotNull())


def _read_sites(value: Column) -> Column:
    read_site = _object_reader(
        asset_id=json_string, tier=json_string, enabled=json_boolean
    )
    sites = F.transform_values(members(value), lambda _serial, entry: read_site(entry))
    return let(
        sites, lambda site_map: F.when(_has_no_nulls(F.map_values(site_map)), site_map)
    )


def _read_rules(value: Column) -> Column:
    return let(
        F.transform(items(value), _object_reader(ruleName=json_string)),
        lambda rules: F.when(_has_no_nulls(rules), rules),
    )
