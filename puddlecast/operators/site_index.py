"""Build the site's root index and the paginated area pages that link to every track's status page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from puddlecast.functions.formatting import escape_html
from puddlecast.operators.running_totals import with_running_totals
from puddlecast.operators.status_page import (
    encode_path_segment,
    render_template,
    status_page_path,
)

ITEMS_PER_PAGE = 500
_NO_AREA = "Tracks without an area"

_LIST_PAGE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<meta name="viewport" content="width=device-width">
<title>{heading}</title>
<main style="font: 1rem/1.5 system-ui; max-width: 36rem; margin: 2rem auto; padding: 0 1rem">
<h1>{heading}</h1>
<ul>
{items}
</ul>
<nav><a href="index.html">All areas</a>{more}</nav>
</main>
</html>
"""
_ITEM = '<li><a href="{address}">{title}</a>: {note}</li>'
_MORE = ' <a href="{address}" rel="next">More</a>'


def build_site_entries(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a list entry for each status report, numbered by title within its area. Null areas form one list."""
    title = coalesce("station_name", "station_id")
    enriched_reports = reports.join(
        stations.select("station_id", "station_name", "area"), "station_id", "left"
    )
    entries = enriched_reports.select(
        "station_id", "area", title.alias("title"), "rain_date", "prediction_label"
    )
    numbered_entries = with_running_totals(
        entries, ["title", "station_id"], {"before": lit(1)}, by=["area"]
    )
    entry_html = render_template(
        _ITEM,
        address=status_page_path(),
        title=escape_html(col("title")),
        note=col("prediction_label"),
    )
    return numbered_entries.select(
        "station_id",
        "area",
        "title",
        (col("before") + 1).alias("list_no"),
        "rain_date",
        "prediction_label",
        status_page_path().alias("page_path"),
        entry_html.alias("entry_html"),
    )


def index_pages(entries: DataFrame) -> DataFrame:
    """Return ``page_path`` and ``html`` for ``index.html``, which lists the areas, and for each area's track list."""
    list_name = coalesce(
        concat(lit("area-"), encode_path_segment(col("area"))), lit("no-area")
    )
    heading = escape_html(coalesce("area", lit(_NO_AREA)))
    track_entries = entries.select(
        list_name.alias("list"), heading.alias("heading"), "list_no", "entry_html"
    )
    # This single-partition window is safe because it only receives one row per area.
    area_no = row_number().over(
        Window.partitionBy(lit("index")).orderBy(asc_nulls_last("area"))
    )
    area_link = render_template(
        _ITEM,
        address=_index_page_path(list_name, lit(1)),
        title=heading,
        note=format_string("%d tracks", "count"),
    )
    area_entries = (
        entries.groupBy("area")
        .count()
        .select(lit("index"), lit("Track conditions"), area_no, area_link)
    )

    # Each page also gets the next page's first item, so it can detect a next page without one task holding the whole list.
    previous_item_page, item_page = (
        ceil((col("list_no") - offset) / ITEMS_PER_PAGE) for offset in (1, 0)
    )
    paginated_entries = track_entries.union(area_entries).withColumn(
        "page_no", explode(sequence(greatest(previous_item_page, lit(1)), item_page))
    )
    items = array_sort(collect_list(struct("list_no", "entry_html")))["entry_html"]
    pages = paginated_entries.groupBy("list", "heading", "page_no").agg(
        items.alias("items")
    )
    next_page_link = render_template(
        _MORE, address=_index_page_path(col("list"), col("page_no") + 1)
    )
    more_html = when(size("items") > ITEMS_PER_PAGE, next_page_link).otherwise("")
    items_html = array_join(F.slice("items", 1, ITEMS_PER_PAGE), "\n")
    html = render_template(
        _LIST_PAGE, heading=col("heading"), items=items_html, more=more_html
    )
    return pages.select(
        _index_page_path(col("list"), col("page_no")).alias("page_path"),
        html.alias("html"),
    )


def _index_page_path(list_name: Column, page_no: Column) -> Column:
    return concat(
        when(page_no > 1, format_string("page%d-", page_no)).otherwise(""),
        list_name,
        lit(".html"),
    )
