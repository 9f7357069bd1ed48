"""Command-line interface for the jobs. Each command's options are derived from its function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from puddlecast import __version__
from puddlecast.functions.formatting import millimetres
from puddlecast.jobs import archive, landing, publishing, releasing, training
from puddlecast.jobs.refresh import refresh_history
from puddlecast.operators.answers import STATUS_OK
from puddlecast.operators.features import FEATURES
from puddlecast.operators.refresh_windows import (
    HISTORICAL,
    LATEST,
    LATEST_DAYS,
    resolve_refresh_window,
)
from puddlecast.plans.catalogue import discover_queries, run_query
from puddlecast.session import build_session
from puddlecast.sources.csv_files import write_history_csv
from puddlecast.sources.http_service import HttpService
from puddlecast.sources.inputs import read_series
from puddlecast.sources.store import Store
from puddlecast.sources.tables import (
    read_table,
    create_station_dataframe,
    stream_files,
    stream_table,
)
from puddlecast.streaming.activity import RainEventStream, SilenceStream
from puddlecast.streaming.totals import CorrectedTotalsStream, DailyTotalsStream

log = logging.getLogger(__name__)

_STREAMS = {
    "daily-totals": DailyTotalsStream,
    "corrected-totals": CorrectedTotalsStream,
    "rain-events": RainEventStream,
    "silences": SilenceStream,
}


def land(spark, service_url, stations, station_ids, landed, output, run_time, **window):
    """Fetch station readings from the rainfall service, land the raw responses, and write each station's outcome."""
    stations_df = _load_stations(spark, stations, station_ids)
    windows = landing.build_fetch_windows(
        stations_df, *resolve_refresh_window(today=run_time.date(), **window)
    )
    outcomes = landing.land_fetches(HttpService(service_url), windows, landed, run_time)
    return _exit_on_station_failure(Store(spark, output).replace(outcomes), output)


def fetch(
    spark, service_url, stations, station_ids, history, output, run_time, **window
):
    """Fetch station readings into the history and write a report of additions, updates and failures."""
    service = HttpService(service_url)
    stations_df = _load_stations(spark, stations, station_ids)
    outcomes = landing.refresh_from_service(
        service, stations_df, history, output, run_time=run_time, **window
    )
    return _exit_on_station_failure(outcomes, output)


def refresh(spark, data, station_ids, history, quarantine, run_time, **window):
    """Aggregate a data folder's readings in a date window into daily totals and upsert them into the history."""
    tables = read_table(spark, data, "stations"), read_table(
        spark, data, "gauge_readings"
    )
    history_df = refresh_history(
        *tables,
        history,
        quarantine,
        run_time=run_time,
        station_ids=station_ids,
        **window,
    )
    return history_df.groupBy("origin").count()


def import_history(spark, files, history, quarantine):
    """Upsert daily rainfall CSV files or an export into the history."""
    return archive.import_history(spark, files, history, quarantine)


def import_observations(spark, files, observations, quarantine):
    """Load a folder of <station>/<name>.csv form exports into the observations table."""
    return archive.import_observations(spark, files, observations, quarantine)


def export_history(spark, history, output):
    """Export the history as CSV files."""
    write_history_csv(read_series(spark, history), output)


def train(spark, history, observations, model, quarantine, features):
    """Fit the condition classifier and save it."""
    return training.train_model(
        spark, history, observations, model, quarantine, features=features
    )


def promote(spark, history, observations, model, test_from, output):
    """Train a candidate model, promote it if it outperforms the live model on recent reports, and rerun predictions."""
    return releasing.retrain_and_promote(
        spark, history, observations, model, output, test_from
    )


def predict(spark, model, history, output):
    """Predict and write the current condition of every track."""
    predictions = Store(spark, output).replace(
        publishing.predict_conditions(spark, model, history)
    )
    return predictions.withColumns(
        {name: millimetres(col(name), decimals=2) for name in FEATURES}
    )


def report(spark, model, history, styles, output, run_time):
    """Publish a JSON status record per track."""
    return publishing.publish_reports(
        spark, model, history, styles, output, run_time
    ).drop("recent")


def site(spark, model, history, styles, stations, output, run_time):
    """Publish a static site: an index and a status page per track."""
    publishing.publish_site(spark, model, history, styles, output, run_time, stations)
    log.info("Published %s/index.html", output)


def morning_run(spark, landed, model, history, quarantine, output, run_time):
    """Merge the fetches that have landed since the last run, predict, publish, and show the conditions that changed."""
    fetches = stream_files(spark, landed, "landed_fetches")
    conditions = publishing.morning_run(
        fetches, model, history, quarantine, output, run_time
    )
    return conditions.filter(~col("prediction").eqNullSafe(col("previous_prediction")))


def catch_up(spark, stream, data, output):
    """Incrementally update a streaming table from the readings files that have arrived since its last run."""
    return _STREAMS[stream](spark, output).catch_up(
        stream_table(spark, data, "gauge_readings")
    )


def query(spark, name, data, output, run_time):
    """Run a named query on a data folder, writing its result to <output>/result and other outputs to <output>/job."""
    return Store(spark, f"{output}/result").replace(
        run_query(spark, name, data, run_time, f"{output}/job")
    )


def _load_stations(
    spark: SparkSession, path: str | None, station_ids: Sequence[str] | None
) -> DataFrame:
    if bool(path) == bool(station_ids):
        raise SystemExit("Give either --stations or --station-ids")
    return (
        Store(spark, path).read()
        if path
        else create_station_dataframe(spark, station_ids)
    )


def _exit_on_station_failure(outcomes: DataFrame, path: str) -> DataFrame:
    """Exit with a non-zero status if any station failed, so that the scheduler detects the failure."""
    failed = outcomes.filter(col("status") != STATUS_OK)
    if count := failed.count():
        failed.show(truncate=False)
        raise SystemExit(
            f"{count} stations failed; the outcome of every station is stored at {path}"
        )
    return outcomes


_COMMANDS = (
    land,
    fetch,
    refresh,
    import_history,
    import_observations,
    export_history,
    train,
    promote,
    predict,
    report,
    site,
    morning_run,
    catch_up,
    query,
)


def _utc_time(text: str) -> datetime:
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


_WINDOW_OPTIONS = {
    "mode": {"choices": (LATEST, HISTORICAL), "default": LATEST},
    "days": {
        "type": int,
        "default": LATEST_DAYS,
        "help": "how far the latest mode looks back",
    },
    "start_date": {
        "type": date.fromisoformat,
        "help": "where the historical mode starts; 90 days ago if not given",
    },
    "end_date": {"type": date.fromisoformat, "help": "today if not given"},
}

_OPTIONS = {
    "data": {"required": True, "help": "folder of input tables"},
    "files": {"required": True, "help": "CSV file or folder"},
    "history": {
        "required": True,
        "help": "path of the daily history; jobs that only read it also take CSV",
    },
    "landed": {"required": True, "help": "folder of landed fetches"},
    "model": {
        "required": True,
        "help": "path of the saved model; predictions also take an .onnx file",
    },
    "observations": {
        "required": True,
        "help": "path of the runners' reports, as a table or as CSV",
    },
    "output": {"required": True, "help": "path for the whole result"},
    "quarantine": {"required": True, "help": "path for refused input and its reasons"},
    "service_url": {"required": True, "help": "root URL of the rainfall service"},
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stream": {"required": True, "choices": _STREAMS},
    "test_from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first date of the reports to test on",
    },
    "features": {"nargs": "+", "choices": FEATURES, "default": FEATURES},
    "run_time": {
        "type": _utc_time,
        "default": "now",
        "help": "ISO time of the run, UTC unless it says otherwise",
    },
    "station_ids": {"nargs": "+", "metavar": "ID"},
    "stations": {"help": "path of the station register"},
    "styles": {
        "help": "table of colours and descriptions, in place of the built-in ones"
    },
}


def _get_command_options(command: Callable) -> dict[str, dict]:
    params = inspect.signature(command).parameters
    return {name: _OPTIONS[name] for name in params if name in _OPTIONS} | (
        _WINDOW_OPTIONS if "window" in params else {}
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command in ``arguments`` and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="puddlecast", description="Track conditions from rain-gauge readings."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, settings in _get_command_options(command).items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
    options = vars(parser.parse_args(arguments))

    logging.basicConfig()
    logging.getLogger("puddlecast").setLevel(logging.INFO)
    result = options.pop("command")(spark or build_session(), **options)
    if result is not None:
        result.show(truncate=False)
