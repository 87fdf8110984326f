"""A persistent registry that tracks model versions, their validation metrics and the active version."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillwatch.models.trees import TreeModel
from tillwatch.sources.tables import local_table
from tillwatch.sources.versioned import KeyedTable

_ENTRY_DDL = "version int, model_name string, valid_n bigint, valid_frauds bigint, roc_auc double, pr_auc double, active boolean"


@dataclass(frozen=True)
class RegistryEntry:
    """A model version and its latest validation metrics."""

    version: int
    model_name: str
    valid_n: int | None = None
    valid_frauds: int | None = None
    roc_auc: float | None = None
    pr_auc: float | None = None
    active: bool = False


class ModelRegistry:
    """A registry of model versions stored under one directory. Concurrent writers are not supported.

    Model files are fully written before an entry references them, and each update is a single atomic commit.
    If a job is interrupted, exactly one version is therefore still active and loadable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._entries = KeyedTable(
            spark, f"{path}/entries", _ENTRY_DDL, keys=("version",)
        )

    def exists(self) -> bool:
        """Return whether any version has been registered at this path."""
        return self._entries.next_version() > 0

    def entries(self) -> DataFrame:
        """Return all registered versions."""
        return self._entries.read()

    def active(self) -> RegistryEntry:
        """Return the entry for the active version."""
        row = self.entries().filter("active").first()
        if row is None:
            raise LookupError(f"{self._path} has no model in service yet")
        return RegistryEntry(*row)

    def newest(self, name: str) -> RegistryEntry:
        """Return the entry for the latest version of the named model."""
        row = (
            self.entries()
            .filter(col("model_name") == name)
            .orderBy(desc("version"))
            .first()
        )
        if row is None:
            raise LookupError(f"{self._path} has no model named {name!r}")
        return RegistryEntry(*row)

    def model_path(self, entry: RegistryEntry) -> str:
        """Return the storage path of a version's trees."""
        return f"{self._path}/versions/{entry.version}"

    def load(self, entry: RegistryEntry) -> TreeModel:
        """Load the model for a registry entry."""
        return TreeModel.load(self._spark, self.model_path(entry))

    def add(self, model: TreeModel, name: str) -> RegistryEntry:
        """Save and register a model as the next version. The first version is activated automatically."""
        version = (self.entries().agg(F.max("version")).first()[0] or 0) + 1
        entry = RegistryEntry(version, name, active=version == 1)
        model.save(self._spark, self.model_path(entry))
        self._commit([entry])
        return entry

    def record(self, entries: Sequence[RegistryEntry], activate: RegistryEntry) -> None:
        """Upsert ``entries`` with their new metrics and make ``activate`` the active version."""
        updates = {
            entry.version: entry for entry in (self.active(), activate, *entries)
        }
        self._commit(
            [
                replace(entry, active=version == activate.version)
                for version, entry in updates.items()
            ]
        )

    def _commit(self, entries: Sequence[RegistryEntry]) -> None:
        self._entries.upsert(
            local_table(self._spark, map(astuple, entries), _ENTRY_DDL)
        )
