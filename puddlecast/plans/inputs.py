"""Input tables and default dates shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from puddlecast.ml.linear_model import LinearModel, load_model, with_prediction
from puddlecast.operators.features import with_features
from puddlecast.operators.observations import labelled_days, filter_valid_reports
from puddlecast.operators.readings import valid_readings
from puddlecast.operators.series import build_daily_series
from puddlecast.operators.stations import explode_rainfall_measures
from puddlecast.schemas import TABLE_SCHEMAS
from puddlecast.sources.history import open_daily_store
from puddlecast.sources.service import ReplayService
from puddlecast.sources.store import Store
from puddlecast.sources.tables import (
    read_in_small_splits,
    read_table,
    stream_table,
    table_path,
)

# Defaults for date arguments. Queries never read the system clock.
RUN_TIME = datetime(2024, 4, 2, 6, 0)
TODAY = RUN_TIME.date()
LAST_MONTH_START = date(2024, 3, 1)
LAST_MONTH_END = date(2024, 3, 31)

# Base URL of the service in the recorded responses.
SERVICE_URL = "https://gauges.example/api"


class Inputs:
    """Provides access to the raw and cleaned tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, self.data_dir, name)

    def finely_split(self, name: str) -> DataFrame:
        """Read a raw table in small input splits, for jobs that shuffle without map-side aggregation."""
        return read_in_small_splits(self.spark, [self.path(name)], TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream with bounded micro-batches."""
        return stream_table(self.spark, self.data_dir, name)

    def recorded_service(self) -> ReplayService:
        return ReplayService(self.finely_split("service_answers"), SERVICE_URL)

    def measures(self) -> DataFrame:
        """Return the catalogued rainfall measures."""
        return explode_rainfall_measures(self.table("stations"))

    def readings(self) -> DataFrame:
        """Return the valid readings with typed columns."""
        return valid_readings(self.table("gauge_readings"))

    def fetches(self) -> DataFrame:
        """Read the landed fetches in small splits, since round-robin repartitioning first sorts each input partition."""
        return self.finely_split("landed_fetches")

    def series(self) -> DataFrame:
        """Return the rainfall history deduplicated to one total per station and date."""
        return build_daily_series(self.finely_split("rainfall_history"))

    def reports(self) -> DataFrame:
        """Return the runners' valid observations with typed columns."""
        return filter_valid_reports(self.table("track_observations"))

    def labelled_days(self) -> DataFrame:
        """Return the observed days with their features and label counts."""
        return labelled_days(self.series(), self.reports())

    def live_model(self) -> LinearModel:
        """Load the saved model that is currently in use."""
        return load_model(self.table("model_weights"))

    def scored_days(self) -> DataFrame:
        """Return every day in the history with its features and the live model's prediction."""
        return with_prediction(
            with_features(self.series()), self.live_model().prediction()
        )

    def training_paths(self) -> tuple[str, str]:
        """Return the paths of the rainfall history and observations tables."""
        return self.path("rainfall_history"), self.path("track_observations")

    def history_store(self, base_dir: str) -> str:
        """Return the path of a writable store under ``base_dir``, seeding it with the history if it is new."""
        return _seed_store(
            open_daily_store(self.spark, f"{base_dir}/history"), self.series()
        )

    def model_store(self, base_dir: str) -> str:
        """Return the path of a writable store under ``base_dir``, seeding it with the saved models if it is new."""
        return _seed_store(
            Store(self.spark, f"{base_dir}/models"), self.table("model_weights")
        )


def _seed_store(store: Store, seed_df: DataFrame) -> str:
    if not store.is_written():
        store.replace(seed_df)
    return store.path
