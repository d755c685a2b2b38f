"""Update the site registry and keep the broker's routes in sync with it."""

import uuid
from decimal import Decimal
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.columns import conform_to_schema
from meterflow.operators.control_documents import parse_requests, extract_site_patches
from meterflow.operators.routes import apply_route_changes, compute_route_changes
from meterflow.operators.sites import apply_patches, build_tier_history
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.session import checkpoint_dataframe
from meterflow.sources.files import FileSystem
from meterflow.sources.reports import split_and_write_rejects
from meterflow.sources.tables import BatchTable

INITIAL_VERSION = Decimal("1.0")
VERSION_STEP = Decimal("0.1")

_SITE_SCHEMA = "struct<site_order: bigint, asset_id: string, tier: string, enabled: boolean, is_new: boolean>"
_DOCUMENT_SCHEMA = (
    f"version string, last_updated timestamp, sites map<string, {_SITE_SCHEMA}>"
)
_PATCH_SCHEMA = "gateway_serial string, saved_at timestamp, doc_id bigint, asset_id string, tier string, enabled boolean"


class StaleRegistryError(RuntimeError):
    """Raised when saving a version whose base is no longer the current version."""


class RegistryVersions:
    """An append-only store of registry versions, each saved as one JSON registry document per site.

    A version is stored in ``versions/after-<base>/<version>``, next to the patches that produced it. It is committed
    by a single rename to a path named after its base, so if two writers share a base, only the first succeeds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def versions(self) -> list[Decimal]:
        return sorted(self._folders())

    def current_version(self) -> Decimal:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"no registry has been saved in {self.folder}")
        return versions[-1]

    def read(self, version: Decimal | None = None) -> DataFrame:
        """Return the sites of a version (default: current), with ``is_new``, the version number and the update time."""
        documents = self.spark.read.json(
            self._folders()[version or self.current_version()],
            _DOCUMENT_SCHEMA,
            mode="FAILFAST",
        )
        return documents.select(
            "*", F.explode("sites").alias("gateway_serial", "site")
        ).selectExpr(
            "gateway_serial",
            "site.*",
            "cast(version as decimal(18,1)) as registry_version",
            "last_updated",
        )

    def documents(self) -> DataFrame:
        """Return all versions as control documents for ``parse_registries``."""
        bodies = self.spark.read.text(list(self._folders().values())).toDF("body")
        return conform_to_schema(
            bodies.withColumn("doc_kind", F.lit("registry")),
            INPUT_SCHEMAS["config_documents"],
        )

    def history(self) -> DataFrame:
        """Return the validity intervals of each site's tier and enabled state, starting from the first version."""
        first_version, *later_versions = sorted(folders := self._folders())
        patches = self.spark.read.schema(_PATCH_SCHEMA).parquet(
            *(f"{dirname(folders[version])}/patches" for version in later_versions)
        )
        return build_tier_history(self.read(first_version), patches)

    def initialise(self, sites: DataFrame) -> "RegistryVersions":
        """Save the first version. Raises ``StaleRegistryError`` if one already exists."""
        self.save(sites.withColumn("is_new", F.lit(False)), INITIAL_VERSION, None)
        return self

    def save(
        self,
        sites: DataFrame,
        version: Decimal,
        base_version: Decimal | None,
        patches: DataFrame | None = None,
    ) -> None:
        """Commit a new current version. Raises ``StaleRegistryError`` if ``base_version`` isn't current at commit time."""
        if base_version is not None and version <= base_version:
            raise ValueError(f"version {version} can't follow {base_version}")
        attempt_id = uuid.uuid4().hex
        target_path = f"{self.folder}/versions/after-{base_version or 'nothing'}"
        if base_version == max(self.versions(), default=None):
            staging_path = f"{self.folder}/_staging/{attempt_id}"
            writer = _to_registry_documents(sites, version).write.option(
                "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
            )
            writer.json(f"{staging_path}/{version}")
            self._files.make_folder(f"{staging_path}/patches/_{attempt_id}")
            if patches is not None:
                patches.write.parquet(f"{staging_path}/patches", mode="append")
            self._files.move(staging_path, target_path)
        if not self._files.exists(f"{target_path}/patches/_{attempt_id}"):
            raise StaleRegistryError(
                f"{self.folder} is no longer at version {base_version}"
            )

    def _folders(self) -> dict[Decimal, str]:
        version_paths = self._files.find(
            f"{self.folder}/versions", "after-*/[0-9]*.[0-9]"
        )
        return {
            Decimal(path.partition("/")[2]): f"{self.folder}/versions/{path}"
            for path in version_paths
        }


def update_registry(documents: DataFrame, folder: str) -> DataFrame:
    """Apply the valid update requests to the current registry, save the result as a new version, and return it.

    Each valid request increments the version by 0.1; if there are none, no version is saved. All requests are logged
    under ``requests``, rejected ones with their reason. If a concurrent run commits first, this raises and can be retried.
    """
    store = RegistryVersions(documents.sparkSession, folder)
    base_version = store.current_version()
    valid_requests = split_and_write_rejects(
        parse_requests(documents),
        f"{store.folder}/requests/{uuid.uuid4().hex}",
        "registry requests",
    )
    request_count, last_saved_micros = valid_requests.agg(
        F.count("*"), F.max(F.unix_micros("saved_at"))
    ).first()
    version = base_version + request_count * VERSION_STEP
    patches = extract_site_patches(valid_requests)
    if request_count:
        updated = apply_patches(store.read(base_version), patches)
        store.save(
            updated.withColumn(
                "last_updated", F.timestamp_micros(F.lit(last_saved_micros))
            ),
            version,
            base_version,
            patches,
        )
    return store.read(version)


def _to_registry_documents(sites: DataFrame, version: Decimal) -> DataFrame:
    conformed = conform_to_schema(
        sites, f"{INPUT_SCHEMAS['sites']}, is_new boolean, last_updated timestamp"
    )
    site_map = F.create_map(
        "gateway_serial",
        F.struct("site_order", "asset_id", "tier", "enabled", "is_new"),
    )
    return conformed.select(
        F.lit(str(version)).alias("version"), "last_updated", site_map.alias("sites")
    )


def route_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of broker rule names. Each batch is a full snapshot, so ``read_latest`` gives the current routes."""
    return BatchTable(spark, path, "rule_name string")


def sync_routes(sites: DataFrame, rules: DataFrame, routes: BatchTable) -> DataFrame:
    """Update the routes so that exactly the enabled critical sites stream, and return the applied changes.

    The registry is read in full before any write, so an unreadable registry fails the job without side effects.
    """
    changes = checkpoint_dataframe(compute_route_changes(sites, rules))
    routes.append(apply_route_changes(rules, changes))
    return changes
