"""Render status reports as self-contained HTML pages using column expressions."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    replace,
    sha2,
    transform,
    url_encode,
    when,
)

from puddlecast.functions.formatting import escape_html, format_fixed_point, millimetres
from puddlecast.schemas import STATION_DAY_KEY

_NO_DATA_TEXT = "no data"
# File systems limit file names to 255 bytes.
_MAX_NAME_LENGTH = 200

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<meta name="viewport" content="width=device-width">
<title>Track at gauge {station}</title>
<style>
main {{ font: 1rem/1.5 system-ui; max-width: 36rem; margin: 2rem auto; padding: 0 1rem }}
header {{ border: .4rem solid var(--condition); border-radius: 1rem; padding: 0 1.5rem }}
table {{ width: 100%; margin: 2rem 0; text-align: left; white-space: nowrap }}
caption {{ text-align: left; font-weight: bold }}
.chart {{ width: 60% }}
.chart div {{ height: 1rem; background: steelblue }}
</style>
<main style="--condition: {colour}">
<header>
<p>Track at gauge {station} on <time>{date}</time></p>
<h1>{label}</h1>
<p>{description}</p>
</header>
<table>
<caption>Rain so far</caption>
<tr><th>Latest day</th><th>Three days</th><th>Seven days</th></tr>
<tr><td>{rain_1d}</td><td>{rain_3d}</td><td>{rain_7d}</td></tr>
</table>
<table>
<caption>Day by day</caption>
{days}
</table>
<footer>As of {updated}</footer>
</main>
</html>
"""

_DAY_ROW_TEMPLATE = '<tr><th>{date}</th><td>{amount}</td><td class="chart"><div style="width: {width}%"></div></td></tr>'


def encode_path_segment(name: Column) -> Column:
    """Encode ``name`` for safe use in both file names and URLs, falling back to a hash if the result is too long."""
    escaped = url_encode(name)
    for character, replacement in {"+": "%20", "*": "%2A", "%": "~"}.items():
        escaped = replace(escaped, lit(character), lit(replacement))
    return when(length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(
        concat(lit("~~"), sha2(name, 256))
    )


def status_page_path() -> Column:
    """Return the path of a station's page relative to the site root."""
    return concat(lit("station-"), encode_path_segment(col("station_id")), lit(".html"))


def render_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its column value, or "no data" if the value is null."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(
                coalesce(fields[field_name].cast("string"), lit(_NO_DATA_TEXT))
            )
    return concat(*parts)


def _render_day_row(day: Column) -> Column:
    width = format_fixed_point(greatest(day["width_pct"], lit(0.0)))
    return render_template(
        _DAY_ROW_TEMPLATE,
        date=day["rain_date"],
        amount=millimetres(day["rainfall_mm"]),
        width=width,
    )


def render_status_pages(reports: DataFrame) -> DataFrame:
    """Render each status report into an ``html`` column. All text from the input data is HTML-escaped."""
    html = render_template(
        _PAGE_TEMPLATE,
        station=escape_html(col("station_id")),
        date=col("rain_date"),
        label=col("prediction_label"),
        colour=escape_html(col("colour")),
        description=escape_html(col("description")),
        rain_1d=millimetres(col("rain_1d")),
        rain_3d=millimetres(col("rain_3d")),
        rain_7d=millimetres(col("rain_7d")),
        days=array_join(transform("recent", _render_day_row), "\n"),
        updated=col("updated_text"),
    )
    return reports.select(*STATION_DAY_KEY, "prediction_label", html.alias("html"))
