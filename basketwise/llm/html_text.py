"""Extract the main text of HTML pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering finds the threshold between
content and boilerplate. Lines above the threshold determine which page regions are kept. Markup is used in two ways:
text in links and in elements marked as menus, ads or similar is not counted, and regions extend to their enclosing
element, so an article keeps its short lines. Among dense regions, the one under the headline is preferred.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.columns import text_or_empty
from basketwise.llm.html_layout import (
    find_eligible_lines,
    find_boilerplate_links,
    expand_content_region,
)
from basketwise.llm.html_lines import LineReader


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing each page's main content.

    Blocks are joined with spaces, whitespace is collapsed and HTML entities are decoded. ``sigma`` is the standard
    deviation of the smoothing kernel, in lines. Pages of any size are parsed in full without a shuffle, and malformed
    HTML is handled on a best-effort basis. Null, empty and boilerplate-only pages produce an empty string. Ties
    between regions go to the first one. Empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (parse_main_text(html.as_py(), sigma) for html in batch), pa.string()
        )

    return pages.withColumn(
        "text", extract(F.make_valid_utf8(text_or_empty(html_column)))
    )


def parse_main_text(html: str, sigma: float = 1.0) -> str:
    page = LineReader().read(html)
    lines = page.lines
    eligible = find_eligible_lines(lines, page.elements)
    # Log scaling prevents a single very long paragraph from forming its own cluster.
    ratios = (
        np.log1p([line.plain_chars / max(line.tags, 1) for line in lines]) * eligible
    )
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    dense = smoothed >= two_means_threshold(np.append(smoothed, 0))
    peak_idx = np.argmax(smoothed * (ratios > 0))
    dense[peak_idx] = True
    mask = (
        expand_content_region(lines, dense & (ratios > 0), eligible)
        & eligible
        & ~find_boilerplate_links(lines)
    )
    return " ".join(line.text for line, keep in zip(lines, mask) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Split the values into two clusters and return the minimum of the upper one.

    In one dimension, evaluating every split point gives the exact optimum.
    """
    sorted_values = np.sort(values)
    n_below = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * (len(sorted_values) - n_below)
    )
    return sorted_values[separation.argmax() + 1]
