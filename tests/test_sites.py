"""Tests for control documents, the site registry and routes. The malformed documents are synthetic test data."""

import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from meterflow.jobs.site_registry import (
    RegistryVersions,
    StaleRegistryError,
    route_table,
    sync_routes,
    update_registry,
)
from meterflow.operators import control_documents
from meterflow.operators.routes import RULE_PREFIX, with_route
from meterflow.operators.sites import build_tier_history, with_site
from meterflow.sources.inputs import read_path
from tests.builders import at, table
from tests.comparison import assert_rows_equal


def documents(spark, kind, bodies, minutes=None):
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    times = [at(minute) for minute in minutes or range(len(bodies))]
    return table(
        spark,
        "config_documents",
        [
            (doc_id, kind, time, text)
            for doc_id, (time, text) in enumerate(zip(times, texts))
        ],
    )


def update(**patches):
    return {"action": "update_sites", "updates": patches}


def test_registry_with_wrong_field_type_is_rejected(spark):
    bodies = [
        {
            "version": "1.2000000000000002",
            "last_updated": 5,
            "sites": {"A": {"tier": None}, "B": {"enabled": False}},
        },
        {},
        {"sites": {"A": {"enabled": "yes"}}},
        {"sites": {"A": {}, "B": 1}},
        {"sites": []},
        '{"sites": {"A": {}}} and more',
    ]
    parsed_df = control_documents.parse_registries(documents(spark, "registry", bodies))
    assert_rows_equal(
        parsed_df.select("doc_id", "reject_reason"),
        list(enumerate([None, None, *["broken"] * 4])),
    )
    expected = [
        (0, serial, "1.2000000000000002", None, None, None, serial == "A")
        for serial in "AB"
    ]
    assert_rows_equal(control_documents.explode_registry_sites(parsed_df), expected)


def test_updates_patch_individual_fields_and_retain_previous_version(spark, tmp_path):
    sites_df = table(
        spark,
        "sites",
        [("AN1", 1, None, None, None), ("AN2", 2, "S2", "CRITICAL", True)],
    )
    bodies = [
        update(AN2={"tier": "late", "enabled": None}),
        update(AN2={"tier": "early", "enabled": False}, AN1={}, AN9876={}),
        update(),
        {"action": "UPDATE_SITES", "updates": {"AN3": {}}},
        '{"action": "update_sites"',
    ]
    store = RegistryVersions(spark, str(tmp_path)).initialise(sites_df)
    updated_df = update_registry(
        documents(spark, "request", bodies, [9, 1, 20, 20, 20]), str(tmp_path)
    )
    expected = [
        ("AN1", 1, None, None, None, False),
        ("AN2", 2, "S2", "late", False, False),
        ("AN9876", 3, "C876", "CRITICAL", True, True),
    ]
    assert_rows_equal(updated_df, [(*row, Decimal("1.2"), at(9)) for row in expected])
    assert store.versions() == [Decimal("1.0"), Decimal("1.2")]
    assert_rows_equal(store.read(Decimal("1.0")).select(*sites_df.columns), sites_df)
    rejected_df = spark.read.parquet(
        str(next(tmp_path.glob("requests/*/refused=true")))
    ).select("doc_id", "reject_reason")
    assert_rows_equal(
        rejected_df, [(2, "no_updates"), (3, "other_action"), (4, "broken")]
    )


def test_separate_runs_preserve_all_updates_and_reject_stale_base_version(
    spark, tmp_path, monkeypatch
):
    sites_df = table(spark, "sites", [("é A ", 1, None, "CRITICAL", None)])
    store = RegistryVersions(spark, str(tmp_path)).initialise(sites_df)
    for body in (
        update(**{"é A ": {"enabled": False}}),
        update(),
        update(B={"tier": "x"}),
    ):
        update_registry(documents(spark, "request", [body]), store.folder)
    site_versions_df = control_documents.explode_registry_sites(
        control_documents.parse_registries(store.documents())
    )
    assert_rows_equal(
        site_versions_df.select(
            "registry_version", "gateway_serial", "tier", "enabled", "last_updated"
        ),
        [("1.0", "é A ", "CRITICAL", True, None), ("1.2", "B", "x", True, at(0))]
        + [(version, "é A ", "CRITICAL", False, at(0)) for version in ("1.1", "1.2")],
    )
    with pytest.raises(StaleRegistryError):
        store.initialise(sites_df)
    # Simulate a race where a concurrent run commits between this run's version check and its rename.
    with monkeypatch.context() as patch, pytest.raises(StaleRegistryError):
        patch.setattr(store, "versions", lambda: [Decimal("1.0")])
        store.save(sites_df, Decimal("1.5"), Decimal("1.0"))
    assert store.current_version() == Decimal("1.2")


def test_tier_history_has_one_period_per_state_change(spark):
    sites_df = table(spark, "sites", [("A", 1, None, None, None)])
    bodies = [
        update(A={"enabled": True}, B={}),
        update(A={"enabled": False}, B={"tier": "CRITICAL"}),
        update(A={"tier": "x"}),
        update(A={"tier": "x", "asset_id": "new"}, B={"enabled": False}),
    ]
    requests_df = control_documents.parse_requests(
        documents(spark, "request", bodies, [0, 100, 100, 900])
    )
    assert_rows_equal(
        build_tier_history(
            sites_df, control_documents.extract_site_patches(requests_df)
        ),
        [
            ("A", 1, None, True, None, at(100), None),
            ("A", 2, None, False, at(100), at(100), 1),
            ("A", 3, "x", False, at(100), None, 2),
            ("B", 1, "CRITICAL", True, at(0), at(900), 0),
            ("B", 2, "CRITICAL", False, at(900), None, 3),
        ],
    )


def test_unregistered_gateways_get_default_site_values(spark):
    gateways_df = table(spark, "gateway_serial string", [("AN1",), ("AN1 ",), ("X",)])
    expected = [("AN1", True, None), ("AN1 ", False, "CN1 "), ("X", False, "CX")]
    assert_rows_equal(
        with_site(gateways_df, table(spark, "sites", [("AN1", 1)])),
        [(*row, "CRITICAL", True) for row in expected],
    )


def test_route_matches_only_exact_topic_of_routed_device(spark):
    valid_page = {"rules": [{"ruleName": f"{RULE_PREFIX}A"}, {"ruleName": "B"}, {}]}
    malformed_page = {"rules": [{"ruleName": f"{RULE_PREFIX}C"}, 7]}
    rules_df = control_documents.extract_rule_names(
        documents(spark, "routes", [valid_page, valid_page, malformed_page])
    )
    topics = ["meters/A", "Meters/A", "meters/A/debug", "meters/B", "meters/C"]
    routed_df = with_route(
        table(spark, "topic string", [(topic,) for topic in topics]), rules_df
    )
    assert_rows_equal(
        routed_df, [(topic, "A" if topic == "meters/A" else None) for topic in topics]
    )


def test_route_sync_converges(spark, tmp_path):
    rows = [
        ("A", 1, None, "CRITICAL", None),
        ("B", 2, None, "CRITICAL", False),
        ("C", 3, None, None, True),
    ]
    sites_df = table(spark, "sites", rows)
    routes_table = route_table(spark, str(tmp_path))
    rules_df = table(
        spark,
        "rule_name string",
        [("other",), *((RULE_PREFIX + serial,) for serial in "BBCZ")],
    )
    changes_df = sync_routes(sites_df, rules_df, routes_table)
    assert_rows_equal(
        changes_df.drop("rule_name"),
        [("A", "create"), ("B", "delete"), ("C", "delete")],
    )
    assert sync_routes(sites_df, routes_table.read_latest(), routes_table).isEmpty()
    assert_rows_equal(
        routes_table.read_latest(),
        [("other",), (f"{RULE_PREFIX}A",), (f"{RULE_PREFIX}Z",)],
    )


def test_route_sync_writes_nothing_if_registry_is_unreadable(spark, tmp_path):
    (tmp_path / "sites.parquet").write_text("this is not Parquet")
    sites_df = read_path(spark, str(tmp_path / "sites.parquet"), "sites")
    routes_table = route_table(spark, str(tmp_path / "routes"))
    with pytest.raises(Py4JJavaError):
        sync_routes(
            sites_df, table(spark, "rule_name string", [("other",)]), routes_table
        )
    assert routes_table.batch_count() == 0
