"""Model registry and dependency graph."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake.models import intermediate, performance, revenue, staging
from staylake.schemas import ENTITIES
from staylake.sources.folders import stored
from staylake.sources.raw import RawReader

RAW_TABLES = {entity.raw_table: entity for entity in ENTITIES}
MODEL_STEPS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class Model:
    """A table or view definition. ``build`` takes the DataFrames named in ``inputs``, in order.

    ``key`` uniquely identifies a row, provided no input has duplicate keys.
    """

    step: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...]


# Topologically sorted: each model is listed after its dependencies.
MODELS = {
    "stg_listings": Model(
        "staging", staging.stage_listings, ("raw_listings",), ("listing_id",)
    ),
    "stg_bookings": Model(
        "staging", staging.stage_bookings, ("raw_bookings",), ("booking_id",)
    ),
    "stg_reviews": Model(
        "staging", staging.stage_reviews, ("raw_reviews",), ("review_id",)
    ),
    "stg_hosts": Model("staging", staging.stage_hosts, ("raw_hosts",), ("host_id",)),
    "int_bookings_enriched": Model(
        step="intermediate",
        build=intermediate.enrich_bookings,
        inputs=("stg_bookings", "stg_listings", "stg_hosts"),
        key=("booking_id",),
    ),
    "int_listings_with_metrics": Model(
        step="intermediate",
        build=intermediate.listings_with_metrics,
        inputs=("stg_listings", "stg_bookings", "stg_reviews"),
        key=("listing_id",),
    ),
    "mart_listings": Model(
        step="marts",
        build=performance.listing_mart,
        inputs=("int_listings_with_metrics", "stg_hosts"),
        key=("listing_id",),
    ),
    "mart_revenue": Model(
        step="marts",
        build=revenue.revenue_mart,
        inputs=("int_bookings_enriched", "stg_listings"),
        key=(*revenue.MARKET_COLUMNS, "booking_month"),
    ),
    "mart_host_performance": Model(
        step="marts",
        build=performance.host_mart,
        inputs=("stg_hosts", "int_bookings_enriched", "stg_reviews"),
        key=("host_id",),
    ),
}

MATERIALIZED_MODELS = [
    name for name, model in MODELS.items() if model.step != "staging"
]

# When enriched bookings are not materialized, two marts build the same rows directly from staging.
_UNMATERIALIZED_MODELS = MODELS | {
    "mart_revenue": replace(
        MODELS["mart_revenue"],
        build=revenue.revenue_mart_from_staging,
        inputs=("stg_bookings", "stg_listings", "stg_hosts"),
    ),
    "mart_host_performance": replace(
        MODELS["mart_host_performance"],
        build=performance.host_mart_from_staging,
        inputs=("stg_hosts", "stg_bookings", "stg_reviews", "stg_listings"),
    ),
}


def get_step_models(step: str) -> list[str]:
    """Return the models built by a pipeline step. They do not depend on each other."""
    return [name for name, model in MODELS.items() if model.step == step]


def with_downstream(model_names: Iterable[str]) -> list[str]:
    """Return the given models and all their transitive dependents, in build order."""
    selected = set(model_names)
    if unknown := selected - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for name, model in MODELS.items():
        if selected.intersection(model.inputs):
            selected.add(name)
    return [name for name in MODELS if name in selected]


class ModelCatalog:
    """Catalog of raw tables and models, accessible by name as lazy DataFrames.

    Queries read only the tables and columns they need.
    """

    def __init__(self, raw_reader: RawReader):
        self._read_raw = raw_reader
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._define(name)
        return self._frames[name]

    def keep(self, name: str, *columns: str) -> None:
        """Materialize the given columns of a model for reuse by models requested later."""
        self._frames[name] = stored(self[name].select(*columns))

    def inputs_of(self, name: str) -> list[DataFrame]:
        """Return the DataFrames for a model's declared inputs."""
        return [self[input_name] for input_name in MODELS[name].inputs]

    def _define(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self._read_raw(RAW_TABLES[name])
        model = _UNMATERIALIZED_MODELS[name]
        return model.build(*(self[input_name] for input_name in model.inputs))


def read_models(
    spark: SparkSession, source: str, until: date | None = None
) -> ModelCatalog:
    """Create a catalog over a source folder, optionally limited to raw rows before ``until``."""
    return ModelCatalog(RawReader(spark, source, until))


def read_deduplicated_hosts(
    spark: SparkSession, source: str, until: date | None = None
) -> DataFrame:
    """Build the host mart from the latest source row per key, without persisting anything."""
    models = read_models(spark, source, until)
    return performance.deduplicated_host_mart(
        models["stg_hosts"], models["stg_bookings"], models["stg_reviews"]
    )
