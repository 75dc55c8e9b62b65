"""Customer segmentation model: feature scaling, embedding and density-based clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import elapsed_days, month_start
from cohortloom.models.scaling import SCALED_FEATURES, FeatureScaler, FeatureScalerModel
from cohortloom.operators.dbcv import dbcv, estimate_dbcv
from cohortloom.operators.dbscan import assign, dbscan, index_core_points
from cohortloom.operators.layout import AXES, LayoutSettings, embed
from cohortloom.operators.projection import FrozenLayout
from cohortloom.operators.rfms import split_cohorts
from cohortloom.operators.spatial import BlockIndex
from cohortloom.operators.validity import summarize_clusters
from cohortloom.runtime import run_concurrently, materialize, materialize_with_metrics
from cohortloom.sources.schemas import (
    FEATURES,
    CUSTOMER_KEY,
    PURCHASED_AT,
    require_columns,
)
from cohortloom.sources.storage import (
    read_json_document,
    write_json_document,
    write_table,
)


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters. If ``layout`` is None, the scaled features are clustered directly."""

    layout: LayoutSettings | None = LayoutSettings()
    eps: float = 0.6
    min_samples: int = 5

    @property
    def layout_axes(self) -> Sequence[str]:
        """The layout coordinate columns, or an empty tuple if there is no layout."""
        return AXES if self.layout else ()

    @property
    def axes(self) -> Sequence[str]:
        """The columns used for clustering."""
        return self.layout_axes or SCALED_FEATURES

    def to_document(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Settings:
        """Deserialize settings from a mapping, using defaults for missing keys."""
        layout = document.get("layout", {})
        return cls(
            **{
                **document,
                "layout": None if layout is None else LayoutSettings(**layout),
            }
        )


WITHOUT_LAYOUT = Settings(layout=None)


class ModelOrigin(NamedTuple):
    """A model's cutoff date and the timezone-naive reference timestamp for recency."""

    split_date: str
    recency_from: str

    @classmethod
    def at_latest(
        cls, df: DataFrame, timestamp: Column, split_date: str
    ) -> ModelOrigin:
        """Create an origin at the latest ``timestamp``, or at the cutoff if ``df`` is empty."""
        latest = F.coalesce(F.max(timestamp), month_start(split_date))
        return cls(split_date, df.agg(latest.cast("string")).first()[0])

    @classmethod
    def of(cls, rfms: DataFrame, split_date: str) -> ModelOrigin:
        """Infer the earliest reference timestamp consistent with all recencies in an RFMS table.

        This is the time of the shop's latest purchase, provided that customer is in the table.
        """
        elapsed = F.make_dt_interval(F.col("recency").cast("int"))
        return cls.at_latest(rfms, F.col(PURCHASED_AT) + elapsed, split_date)

    def moment(self) -> Column:
        """Return ``recency_from`` as a timestamp literal."""
        return F.lit(self.recency_from).cast("timestamp_ntz")


def scale(scaler: FeatureScalerModel, customers: DataFrame) -> DataFrame:
    """Store ``people`` with their features scaled. A missing or infinite feature is refused."""
    all_finite = " AND ".join(
        f"abs({name}) < double('inf')" for name in SCALED_FEATURES
    )
    scaled, metrics = materialize_with_metrics(
        scaler.transform(customers),
        unusable=F.expr(f"count_if(({all_finite}) IS NOT TRUE)"),
    )
    if metrics["unusable"]:
        raise ValueError(
            f"{metrics['unusable']} persons have a missing or infinite feature"
        )
    return scaled


def fit_and_scale(baseline: DataFrame) -> tuple[FeatureScalerModel, DataFrame]:
    """Fit a scaler on the baseline and return it with the customer keys and scaled features."""
    require_columns(baseline, (CUSTOMER_KEY, *SCALED_FEATURES), "The baseline")
    features = baseline.select(CUSTOMER_KEY, *SCALED_FEATURES)
    scaler = FeatureScaler().fit(features)
    return scaler, scale(scaler, features)


class SegmentationModel(Model):
    """A fitted segmentation model. Applying it to new customers does not modify it.

    ``baseline`` has one row per customer: scaled features, layout coordinates (if any),
    ``cluster`` and ``is_core``. ``features`` holds the same customers' unscaled features. Both stay
    distributed; the rest of the model state is a few scalars.
    """

    def __init__(
        self,
        settings: Settings,
        scaler: FeatureScalerModel,
        baseline: DataFrame,
        features: DataFrame,
        origin: ModelOrigin | None = None,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.scaler = scaler
        self.origin = origin
        self.baseline, self.features = baseline, features

    def require_origin(self) -> ModelOrigin:
        """Return the origin or raise if unset. It is needed for tables built at another time."""
        if self.origin is None:
            raise ValueError(
                "The model lacks its cutoff or the moment that recency counts from"
            )
        return self.origin

    def with_own_recency(self, customers: DataFrame) -> DataFrame:
        """Recompute ``recency`` relative to the baseline's reference timestamp."""
        require_columns(customers, [PURCHASED_AT], "The RFMS table")
        reference_time = self.require_origin().moment()
        return customers.withColumn(
            "recency", elapsed_days(F.col(PURCHASED_AT), reference_time)
        )

    @cached_property
    def _frozen_layout(self) -> FrozenLayout | None:
        layout = self.settings.layout
        return layout and FrozenLayout.of(self.baseline, SCALED_FEATURES, layout)

    @cached_property
    def _core_points(self) -> BlockIndex:
        return index_core_points(self.baseline, self.settings.axes)

    def prepare(self) -> SegmentationModel:
        """Build the baseline indexes eagerly so that they outlive later scopes."""
        _ = self._frozen_layout, self._core_points
        return self

    def label(self, customers: DataFrame) -> DataFrame:
        """Join the fitted ``cluster`` onto baseline customer rows, such as their raw features."""
        return customers.join(
            self.baseline.select(CUSTOMER_KEY, "cluster"), CUSTOMER_KEY
        )

    def place(self, customers: DataFrame) -> DataFrame:
        """Project new customers using the fitted scaler and layout, and materialize the result."""
        scaled = scale(self.scaler, customers)
        return (
            materialize(self._frozen_layout.project(scaled))
            if self.settings.layout
            else scaled
        )

    def assign(self, projected: DataFrame) -> DataFrame:
        """Add the ``cluster`` and ``dist`` of the nearest baseline core point within ``eps``."""
        return assign(self._core_points, projected, self.settings.eps)

    def recluster(self, projected: DataFrame) -> DataFrame:
        """Run DBSCAN on projected customers. Cluster IDs are unrelated to the baseline's."""
        settings = self.settings
        return dbscan(
            projected, CUSTOMER_KEY, settings.axes, settings.eps, settings.min_samples
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.recluster(self.place(dataset))

    def metrics(self, dbcv_sample: int | None = None) -> DataFrame:
        """Return a single-row summary of customers, clusters, noise and DBCV.

        If ``dbcv_sample`` is set, about that many customers per cluster are scored and the column
        is named ``dbcv_estimate`` instead of ``dbcv_score``.
        """
        labelled, axes = self.baseline, self.settings.axes
        if dbcv_sample is None:
            name = "dbcv_score"
            scores = dbcv(labelled, CUSTOMER_KEY, axes)
        else:
            name = "dbcv_estimate"
            scores = estimate_dbcv(labelled, CUSTOMER_KEY, axes, dbcv_sample)
        summary = summarize_clusters(labelled).drop("largest_cluster")
        return summary.withColumn(name, scores.agg(F.max("dbcv_score")).scalar())

    def save(self, folder: str) -> SegmentationModel:
        """Store the model and return it as read back. It cannot be loaded while half-written."""
        spark = self.baseline.sparkSession
        manifest_path = f"{folder}/model.json"
        write_json_document(spark, manifest_path, {})
        tables = {"baseline": self.baseline, "features": self.features}
        run_concurrently(
            spark, [partial(write_table, t, f"{folder}/{n}") for n, t in tables.items()]
        )
        document = {
            "settings": self.settings.to_document(),
            "scaler": self.scaler.to_document(),
        }
        write_json_document(
            spark,
            manifest_path,
            document | (self.origin._asdict() if self.origin else {}),
        )
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentationModel:
        """Load a model written to ``folder`` by ``save``."""
        document = read_json_document(spark, f"{folder}/model.json")
        if not document:
            raise FileNotFoundError(f"No finished model in {folder}")
        origin = ModelOrigin(*map(document.get, ModelOrigin._fields))
        return cls(
            Settings.from_document(document["settings"]),
            FeatureScalerModel.from_document(document["scaler"]),
            spark.read.parquet(f"{folder}/baseline"),
            spark.read.parquet(f"{folder}/features"),
            origin if all(origin) else None,
        )


class Segmentation(Estimator):
    """Estimator that expects one row per customer with the four features; ignores other columns.

    Set the baseline's ``origin`` if the model will be applied to tables built later.
    """

    def __init__(
        self, settings: Settings = Settings(), origin: ModelOrigin | None = None
    ) -> None:
        super().__init__()
        self.settings, self.origin = settings, origin

    def _fit(self, dataset: DataFrame) -> SegmentationModel:
        settings = self.settings
        scaler, points = fit_and_scale(dataset)
        if settings.layout:
            points = materialize(embed(points, SCALED_FEATURES, settings.layout))
        labelled = dbscan(
            points, CUSTOMER_KEY, settings.axes, settings.eps, settings.min_samples
        )
        features = dataset.select(CUSTOMER_KEY, *FEATURES)
        return SegmentationModel(settings, scaler, labelled, features, self.origin)


def fit_at_cutoff(
    rfms: DataFrame, split_date: str, settings: Settings = Settings()
) -> SegmentationModel:
    """Fit a model on the baseline cohort of a materialized RFMS table and record its origin."""
    baseline, _ = split_cohorts(rfms, split_date)
    return Segmentation(settings, ModelOrigin.of(rfms, split_date)).fit(baseline)
