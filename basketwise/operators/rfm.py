"""Recency, frequency and monetary (RFM) scores, and the customer segments built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.ordering import get_num_ranges, tile
from basketwise.sources.storage import materialize

TILES = 5
SCORES = ("recency_score", "frequency_score", "monetary_score")

# Segment rules in priority order. The rules overlap, and the first match wins.
SEGMENT_RULES = {
    "Champions": "recency_score = 5 AND frequency_score >= 4 AND monetary_score >= 4",
    "Loyal Customers": "recency_score >= 4 AND frequency_score >= 3",
    "Potential Loyalists": "recency_score >= 3 AND frequency_score >= 2 AND monetary_score >= 2",
    "New Customers": "recency_score = 5 AND frequency_score = 1",
    "At Risk": "recency_score <= 2 AND frequency_score >= 2 AND monetary_score >= 2",
    "Hibernating": "recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2",
}
OTHER_SEGMENT = "Others"

# Wrapping the aggregate in ``inline`` stops Spark from pruning its columns differently for each consumer. They then
# reuse one shuffle, and the lines are scanned once no matter how often a query references this table.
RFM_BASE = """
    WITH customers AS (
        SELECT inline(array(struct(customer_id, MAX(invoice_date) AS last_purchase,
                                   COUNT(DISTINCT invoice) AS frequency, SUM(total_price) AS monetary)))
        FROM {staged} GROUP BY customer_id
    )
    SELECT customer_id, datediff((SELECT MAX(last_purchase) FROM customers), last_purchase) AS recency,
           frequency, monetary
    FROM customers"""

# Sort keys that order customers from worst to best per measure. Null recency sorts last and null amounts sort first.
# The keys share one type so that all three measures can be stacked and searched together.
_KEY_TYPE = (
    "STRUCT<measure: INT, level: BIGINT, amount: DECIMAL(38, 4), customer_id: BIGINT>"
)
_SORT_KEYS = (
    f"CAST((0, coalesce(-recency, 1), NULL, customer_id) AS {_KEY_TYPE})",
    f"CAST((1, frequency, NULL, customer_id) AS {_KEY_TYPE})",
    f"CAST((2, 0, monetary, customer_id) AS {_KEY_TYPE})",
)

# Find each measure's tile boundary keys. A bounded sample splits the keys into ranges, and per-range row counts
# identify the few ranges that contain a boundary. Only those ranges are broadcast, and only their keys are sorted.
_TILE_BOUNDARIES = """
    WITH keys AS (SELECT explode(array({keys})) AS key FROM {{base}}),
    sampled AS (
        SELECT sort_array(collect_list(key)) FROM keys
        WHERE abs(xxhash64(key) / pow(2, 63)) * (SELECT 3 * COUNT(*) FROM {{base}}) < {sample_size}
    ),
    searched AS (SELECT key, {search} FROM (SELECT key, (TABLE sampled) AS boundaries FROM keys)),
    ranged AS (SELECT key, key.measure, part FROM searched),
    counted AS (
        SELECT measure, part, COUNT(*) AS inside,
               SUM(COUNT(*)) OVER (PARTITION BY measure ORDER BY part) - COUNT(*) AS earlier,
               SUM(COUNT(*)) OVER (PARTITION BY measure) AS total
        FROM ranged GROUP BY measure, part
    ),
    divided AS (SELECT * FROM counted WHERE {tile_before_range} < {tile_after_range}),
    ranked AS (
        SELECT /*+ BROADCAST(divided) */ measure, key, total,
               earlier + ROW_NUMBER() OVER (PARTITION BY measure, part ORDER BY key) AS position
        FROM ranged JOIN divided USING (measure, part)
    )
    SELECT array({starts}) FROM ranked WHERE {tile_before_row} < {tile_of_row}"""

_SCORES = """
    SELECT * EXCEPT (starts), {scores}, concat_ws('', recency_score, frequency_score, monetary_score) AS rfm_segment
    FROM (SELECT *, ({tile_starts}) AS starts FROM {{base}})"""


def rfm_base(staged: DataFrame) -> DataFrame:
    """Return each customer's days since last purchase (as of the latest date in the data), order count and revenue."""
    return staged.sparkSession.sql(RFM_BASE, staged=staged)


def build_scores_template(spark: SparkSession, num_tiles: int = TILES) -> str:
    """Build SQL that scores the table ``{base}`` like ``NTILE``, but without a single-partition sort."""
    num_ranges = get_num_ranges(spark)
    boundaries_sql = _TILE_BOUNDARIES.format(
        keys=", ".join(_SORT_KEYS),
        sample_size=num_ranges * 3 // 4,
        search=_build_binary_search_sql(num_ranges),
        tile_before_range=tile("greatest(earlier, 1)", "total", num_tiles),
        tile_after_range=tile("earlier + inside", "total", num_tiles),
        tile_before_row=tile("greatest(position - 1, 1)", "total", num_tiles),
        tile_of_row=tile("position", "total", num_tiles),
        starts=", ".join(
            f"collect_list(key) FILTER (WHERE measure = {measure})"
            for measure in range(len(_SORT_KEYS))
        ),
    )
    score_exprs = []
    for measure, (key, score_col) in enumerate(zip(_SORT_KEYS, SCORES)):
        increments = (
            f" + IF(get(starts[{measure}], {index}) <= {key}, 1, 0)"
            for index in range(num_tiles - 1)
        )
        score_exprs.append(f"1{''.join(increments)} AS {score_col}")
    return _SCORES.format(scores=", ".join(score_exprs), tile_starts=boundaries_sql)


def _build_binary_search_sql(num_ranges: int) -> str:
    """Build an unrolled binary search as a SELECT list. ``part`` is the number of sorted ``boundaries`` <= ``key``."""
    exprs, low = [], "0"
    for bit in reversed(range((num_ranges - 1).bit_length())):
        exprs.append(
            f"{low} + IF(get(boundaries, {low} + {2**bit - 1}) <= key, {2**bit}, 0) AS low{bit}"
        )
        low = f"low{bit}"
    return ", ".join([*exprs, f"{low} AS part"])


def rfm_scores(base: DataFrame, num_tiles: int = TILES) -> DataFrame:
    """Score each measure from 1 to ``num_tiles`` (best) and concatenate the scores as ``rfm_segment``.

    ``base`` is the materialized output of ``rfm_base``. Tiles are equal-sized and ties are broken by customer id, so
    equal values can get different scores.
    """
    return base.sparkSession.sql(
        build_scores_template(base.sparkSession, num_tiles), base=base
    )


def rfm(staged: DataFrame) -> DataFrame:
    """Build the RFM mart, aggregating the lines only once."""
    return rfm_scores(materialize(rfm_base(staged)))


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add the name of each customer's ``segment``."""
    matches = [F.when(F.expr(rule), name) for name, rule in SEGMENT_RULES.items()]
    return scored.withColumn("segment", F.coalesce(*matches, F.lit(OTHER_SEGMENT)))
