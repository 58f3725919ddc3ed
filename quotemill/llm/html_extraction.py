"""Extract the main text of web pages using text-to-tag ratios.

Follows Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). The ratio of
characters to tags is computed per line and smoothed with a Gaussian kernel, and 2-means clustering
sets the threshold above which a line is *dense*. The element where dense lines are concentrated is
the content region. It is kept in full to preserve headings and short paragraphs.

Pages are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.html_layout import PageLayout
from quotemill.llm.html_lines import parse_lines
from quotemill.llm.tables import use_small_batches


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` from ``html``, and ``n_chars`` for each row.

    ``sigma`` is the smoothing kernel width in lines. Null and empty pages, and pages with no
    content, produce an empty string. Pages are never truncated, and malformed markup is tolerated.
    Null ids, null URLs and duplicate rows are preserved. Ties between equally dense regions go to
    the first. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_page_text(html.as_py() or "", sigma) for html in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    use_small_batches(pages.sparkSession)
    return (
        pages.select(pages["page_id"].cast("bigint"), "url", "html")
        .mapInArrow(extract_batches, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return the content lines of a single page, joined with spaces."""
    layout = PageLayout(*parse_lines(html))
    ratios = (
        np.array([line.text_to_tag_ratio for line in layout.lines]) * layout.eligible
    )
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma) * (ratios > 0)
    region = layout.content_region((smoothed > cluster_threshold(smoothed)).tolist())
    return " ".join(line.text for line in region)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary for ``values``, which must not be all zero.

    The lower centroid is fixed at zero so that a page containing only content is not split in two.
    """
    threshold = 0.0
    while (midpoint := values[values > threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold
