"""Storage locations for a deployment's layers, model and published tables."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Lakehouse:
    """Paths shared by the jobs. They can be on any file system that Spark can access."""

    bronze: str
    silver: str
    gold: str
    model: str
    registry: str
    published: str
    quarantine: str
    rulings: str
    progress: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Lakehouse":
        """Build the default layout under ``root``. Keyword arguments override individual paths."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )
