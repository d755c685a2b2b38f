"""Expected results of the site queries, in DuckDB SQL."""

from meterflow.operators.routes import RULE_PREFIX
from meterflow.plans.common_sql import finite

DOCUMENTS_CTE = "documents_read AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM config_documents)"

RULES_CTE = f"""{DOCUMENTS_CTE},
rules AS (
    SELECT DISTINCT unnest(json_extract_string(doc, '$.rules[*].ruleName')) AS rule_name
    FROM documents_read WHERE doc_kind = 'routes')"""

_SITE_FIELDS = """site.key AS gateway_serial, site.value ->> 'asset_id' AS asset_id, site.value ->> 'tier' AS tier,
    CAST(site.value ->> 'enabled' AS BOOLEAN) AS enabled"""

# If a document has duplicate keys for a site, keep the last entry.
_KEEP_LAST_SITE_ENTRY = (
    "QUALIFY site.id = max(site.id) OVER (PARTITION BY doc_id, site.key)"
)

_PATCHES_CTE = f"""{DOCUMENTS_CTE},
patches AS (
    SELECT saved_at, doc_id, {_SITE_FIELDS}
    FROM documents_read, json_each(doc, '$.updates') site
    WHERE doc_kind = 'request' AND json_extract_string(doc, '$.action') = 'update_sites' {_KEEP_LAST_SITE_ENTRY})"""

SITE_REGISTRY_SCAN = f"""
WITH {DOCUMENTS_CTE},
listed AS (
    SELECT doc_id, doc, {_SITE_FIELDS}
    FROM documents_read, json_each(doc, '$.sites') site WHERE doc_kind = 'registry' {_KEEP_LAST_SITE_ENTRY})
SELECT doc_id, gateway_serial, doc ->> 'version' AS registry_version,
       TRY_CAST(doc ->> 'last_updated' AS TIMESTAMPTZ) AS last_updated,
       asset_id, tier, coalesce(enabled, true) AS enabled
FROM listed
"""

SITE_REGISTRY_UPDATE = f"""
WITH {_PATCHES_CTE},
steps AS (
    SELECT gateway_serial, asset_id, tier, enabled, 0 AS step, false AS is_new FROM sites
    UNION ALL
    SELECT DISTINCT gateway_serial, 'C' || right(gateway_serial, 3), 'CRITICAL', true, 0, true
    FROM patches ANTI JOIN sites USING (gateway_serial)
    UNION ALL
    SELECT gateway_serial, asset_id, tier, enabled, rank() OVER (ORDER BY saved_at, doc_id), false FROM patches)
SELECT gateway_serial, arg_max(asset_id, step) AS asset_id, arg_max(tier, step) AS tier,
       arg_max(enabled, step) AS enabled, bool_or(is_new) AS is_new,
       (SELECT CAST(1.0 + 0.1 * count(DISTINCT doc_id) AS DECIMAL(18, 1)) FROM patches) AS registry_version,
       (SELECT max(saved_at) FROM patches) AS last_updated
FROM steps GROUP BY gateway_serial
"""

SITE_TIER_HISTORY = f"""
WITH {_PATCHES_CTE},
site_events AS (
    SELECT gateway_serial, tier, enabled, true AS listed FROM sites
    UNION ALL BY NAME
    SELECT gateway_serial, tier, enabled, saved_at, doc_id, false AS listed FROM patches),
states AS (
    SELECT gateway_serial, saved_at, doc_id, row_number() OVER w AS step,
           coalesce(last_value(tier IGNORE NULLS) OVER w, if(bool_or(listed) OVER w, NULL, 'CRITICAL')) AS tier,
           coalesce(last_value(enabled IGNORE NULLS) OVER w, true) AS enabled
    FROM site_events WINDOW w AS (PARTITION BY gateway_serial ORDER BY saved_at NULLS FIRST, doc_id)),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY gateway_serial ORDER BY step)
    QUALIFY step = 1 OR tier IS DISTINCT FROM lag(tier) OVER w OR enabled <> lag(enabled) OVER w)
SELECT gateway_serial, CAST(row_number() OVER w AS INTEGER) AS period_no, tier, enabled,
       saved_at AS valid_from, lead(saved_at) OVER w AS valid_to, doc_id
FROM changes WINDOW w AS (PARTITION BY gateway_serial ORDER BY step)
"""

SITE_LOOKUP = f"""
SELECT seen.gateway_serial, readings, sites.gateway_serial IS NOT NULL AS listed,
       if(listed, asset_id, 'C' || right(seen.gateway_serial, 3)) AS asset_id,
       coalesce(tier, 'CRITICAL') AS tier, coalesce(enabled, true) AS enabled, asset_name, company_id,
       coalesce({finite('transformer_capacity')}, 0) AS transformer_capacity
FROM (SELECT gateway_serial, count(*) AS readings FROM lake_readings WHERE gateway_serial IS NOT NULL GROUP BY 1) seen
LEFT JOIN sites ON sites.gateway_serial = seen.gateway_serial
LEFT JOIN gateways ON gateways.gateway_serial = seen.gateway_serial
"""

ROUTE_SYNC = f"""
WITH {RULES_CTE},
wanted AS (
    SELECT gateway_serial, '{RULE_PREFIX}' || gateway_serial AS rule_name,
           coalesce(tier = 'CRITICAL', false) AND coalesce(enabled, true) AS streams
    FROM sites)
SELECT gateway_serial, if(streams, 'create', 'delete') AS action, rule_name
FROM wanted WHERE streams <> EXISTS (SELECT 1 FROM rules WHERE rules.rule_name = wanted.rule_name)
"""
