"""HTTP client for the remote rainfall service. Requests are sent from the executors."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, lit, replace, url_encode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from puddlecast.operators.answers import RESPONSE_ITEM_LIMIT, HTTP_OK, parse_page_items
from puddlecast.operators.refresh_windows import split_windows_into_slices
from puddlecast.operators.stations import RAINFALL_PARAMETER
from puddlecast.schemas import STATION_MEASURE_KEY, STATION_WINDOW_KEY
from puddlecast.session import checkpoint_dataframe
from puddlecast.sources.service import catalogue_url, readings_url

# Sends one GET request and returns (status, body), or (None, None) if there is no response.
Transport = Callable[[str, Mapping[str, object]], tuple[int | None, str | None]]

_TIMEOUT_SECONDS = 60
_MAX_REPEATED_PAGES = 100
_NEWEST_FIRST_PARAMS = {"_sorted": ""}
_PAGE_SCHEMA = "page_no int, http_status int, body string, overflow boolean"


def web_transport() -> Transport:
    """Create a keep-alive transport that retries transient failures with exponential backoff."""
    import requests

    retry = requests.adapters.Retry(
        total=4,
        backoff_factor=1,
        status_forcelist=(429, 500, 502, 503, 504),
        raise_on_status=False,
    )
    session = requests.Session()
    for scheme in ("http://", "https://"):
        session.mount(scheme, requests.adapters.HTTPAdapter(max_retries=retry))

    def get(
        url: str, parameters: Mapping[str, object]
    ) -> tuple[int | None, str | None]:
        try:
            response = session.get(url, params=parameters, timeout=_TIMEOUT_SECONDS)
        except requests.RequestException:
            return None, None
        return response.status_code, response.text

    return get


@dataclass(frozen=True)
class HttpService:
    """Client for the ``<root_url>/id/stations/<id>/measures`` and ``<measure id>/readings`` endpoints.

    Implements :class:`~puddlecast.sources.service.RawResponseService` and ``ReadingsService``. Requests are distributed
    over ``connections`` tasks (one per core by default). Each task gets a transport from ``connect`` and holds one page
    in memory at a time. Pages stay below the service limit so that a full page is not mistaken for a truncated response.
    """

    root_url: str
    connect: Callable[[], Transport] = web_transport
    connections: int | None = None
    page_size: int = RESPONSE_ITEM_LIMIT // 2
    slice_days: int = 32

    def __post_init__(self):
        if not 2 <= self.page_size <= RESPONSE_ITEM_LIMIT:
            raise ValueError(f"page_size must lie between 2 and {RESPONSE_ITEM_LIMIT}")

    def catalogues(self, stations_df: DataFrame) -> DataFrame:
        url = catalogue_url(
            self.root_url, replace(url_encode("station_id"), lit("+"), lit("%20"))
        )
        return self._ask(
            stations_df.select("station_id"), url, {"parameter": RAINFALL_PARAMETER}
        ).drop("overflow")

    def answers(self, measures_df: DataFrame, windows_df: DataFrame) -> DataFrame:
        """Request each window in multi-day slices, paginating only single-day requests.

        If a slice overflows one page for any measure, it is requested again day by day for all of the station's
        measures. This distributes a high-volume station across the cluster.
        """
        slices_df = split_windows_into_slices(
            windows_df, ["station_id"], self.slice_days
        )
        slice_pages_df = self._ask(
            slices_df.join(measures_df.select(*STATION_MEASURE_KEY), "station_id"),
            readings_url(),
            _NEWEST_FIRST_PARAMS,
        )
        overflow_df = slice_pages_df.where("overflow").select(*STATION_WINDOW_KEY)
        daily_requests_df = split_windows_into_slices(
            slice_pages_df.join(overflow_df, STATION_WINDOW_KEY, "left_semi"),
            STATION_MEASURE_KEY,
            1,
        )
        daily_pages_df = self._ask(
            daily_requests_df, readings_url(), _NEWEST_FIRST_PARAMS
        )
        return (
            slice_pages_df.join(overflow_df, STATION_WINDOW_KEY, "left_anti")
            .unionByName(daily_pages_df)
            .drop("overflow")
        )

    def holdings(self, measures_df: DataFrame) -> DataFrame:
        return self._ask(
            measures_df.select(*STATION_MEASURE_KEY),
            readings_url(),
            _NEWEST_FIRST_PARAMS,
        ).drop("overflow")

    def readings(self, measures_df: DataFrame, start: date, end: date) -> DataFrame:
        windows_df = measures_df.select(
            "station_id", lit(start).alias("start_date"), lit(end).alias("end_date")
        )
        responses_df = self.answers(measures_df, windows_df)
        if (
            failed := responses_df.where(parse_page_items().isNull())
            .select("measure_id", "http_status")
            .first()
        ):
            raise ConnectionError(
                f"No readable answer for {failed.measure_id} (HTTP status {failed.http_status})"
            )
        return responses_df.select(
            *STATION_MEASURE_KEY,
            inline(parse_page_items()).alias("date_time", "value_text"),
        )

    def _ask(
        self, requests_df: DataFrame, url: Column, parameters: Mapping[str, str]
    ) -> DataFrame:
        schema = StructType([*requests_df.schema, *StructType.fromDDL(_PAGE_SCHEMA)])
        fetch_partition = partial(
            _send_requests,
            self.connect,
            parameters,
            self.page_size,
            to_arrow_schema(schema),
        )
        num_partitions = (
            self.connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = (
            requests_df.repartition(num_partitions, *requests_df.columns)
            .withColumn("url", url)
            .sortWithinPartitions("url")
        )
        # Repeating a request may return different data, so checkpoint the responses to survive executor loss.
        return checkpoint_dataframe(partitioned_df.mapInArrow(fetch_partition, schema))


def _send_requests(
    connect: Callable[[], Transport],
    parameters: Mapping[str, str],
    page_size: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    transport = connect()
    for request in (row for batch in batches for row in batch.to_pylist()):
        start = request.get("start_date")
        end = request.get("end_date")
        date_params = {"startdate": str(start), "enddate": str(end)} if start else {}
        for page_no, page in enumerate(
            _pages(transport, request["url"], {**parameters, **date_params}, page_size)
        ):
            overflow = page.is_full and start != end
            response = {
                "page_no": page_no,
                "http_status": page.status,
                "body": None if overflow else page.body,
            }
            yield pa.RecordBatch.from_pylist(
                [request | response | {"overflow": overflow}], schema
            )
            if overflow:
                break


class _Page(NamedTuple):
    status: int | None
    body: str | None
    is_full: bool = False


def _pages(
    transport: Transport, url: str, parameters: Mapping[str, str], page_size: int
) -> Iterator[_Page]:
    """Paginate a result set that may grow while it is being read, returning each item once.

    New items shift older ones to higher offsets, so each request overlaps the previous page and only the items after
    that page's end are kept. Items inserted before the current position are left for the next fetch.
    """
    offset = 0
    overlap = page_size // 10 + 1
    previous_keys = []
    repeated_pages = 0
    while True:
        status, body = transport(
            url, {**parameters, "_limit": page_size, "_offset": offset}
        )
        if (items := _parse_items(status, body)) is None:
            yield _Page(status, body)
            return
        keys = list(map(_item_key, items))
        is_full = len(items) >= page_size
        resume_index = _find_resume_position(previous_keys, keys)
        repeated_pages = repeated_pages + 1 if resume_index == len(items) else 0
        if repeated_pages > _MAX_REPEATED_PAGES or (
            resume_index is None and not is_full
        ):
            # The service is ignoring offsets, or the resume point no longer exists. Treat either as a failed request.
            yield _Page(None, None)
            return
        if resume_index is not None:
            yield _Page(
                status,
                json.dumps({"items": items[resume_index:]}) if resume_index else body,
                is_full,
            )
            previous_keys = keys[-overlap:]
        if not is_full:
            return
        offset += len(items) - overlap


def _parse_items(status: int | None, body: str | None) -> list | None:
    """Return a response's items, or None if it failed or is malformed. Decimals stay strings to preserve precision."""
    try:
        items = json.loads(body, parse_float=str).get("items")
    except (ValueError, TypeError, AttributeError):
        return None
    return (items if isinstance(items, list) else []) if status == HTTP_OK else None


def _item_key(item: object) -> object:
    """Return a deduplication key that stays stable if the item's value is corrected."""
    return (item.get("@id"), item.get("dateTime")) if isinstance(item, dict) else item


def _find_resume_position(previous_keys: list, keys: list) -> int | None:
    """Return the index in ``keys`` just after a contiguous match of ``previous_keys``, falling back to its suffixes."""
    if not previous_keys:
        return 0
    candidate_ends = [
        index + 1 for index, key in enumerate(keys) if key == previous_keys[-1]
    ]
    while candidate_ends:
        for end in candidate_ends:
            if keys[max(end - len(previous_keys), 0) : end] == previous_keys:
                return end
        previous_keys = previous_keys[len(previous_keys) // 2 :]
    return None
