"""Write static HTML files from the executors."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puddlecast.sources.folders import Folder


def write_pages(pages: DataFrame, folder: str) -> int:
    """Write each row's ``html`` to the file ``page_path`` in ``folder``, and return the number of pages."""
    uri = Folder(pages.sparkSession, folder).uri().replace("s3a://", "s3://", 1)
    counts_df = pages.select("page_path", "html").mapInArrow(
        partial(_write_batches, uri), "pages bigint"
    )
    return counts_df.agg(F.sum("pages")).first()[0] or 0


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    # Write to a temporary file and rename it, so a failed or speculative task cannot leave a partial page.
    temp_path = f"{folder}/.draft-{TaskContext.get().taskAttemptId()}"
    for batch in batches:
        for page in batch.to_pylist():
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(page["html"].encode())
            filesystem.move(temp_path, f"{folder}/{page['page_path']}")
        yield pa.record_batch({"pages": [batch.num_rows]})
