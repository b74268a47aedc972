"""Customer-level queries over a folder of tables (``crm_customers``, ``shop_orders``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The ``*_SQL`` constants
state the same results in plain SQL over tables named as stored; the test-suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import whole_days_between
from ledgerlens.functions.text import contact_label
from ledgerlens.operators import persons, purchases, valuation
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.ranking import with_global_position
from ledgerlens.operators.reordering import customer_history, reorder_chance
from ledgerlens.operators.segments import segment_distribution as _distribution
from ledgerlens.operators.segments import segment_stats as _stats
from ledgerlens.operators.segments import segment_summary_lines as _summary_lines
from ledgerlens.session import require_checkpoint_dir, run_folder
from ledgerlens.sources import tables

AS_OF = valuation.DEFAULT_AS_OF


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_profile(tables.orders(spark, data_dir), tables.customers(spark, data_dir))


def _profile_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile materialised once (one row per customer, far smaller than the orders) for
    results that read it twice - its rows and the profile-wide maximum spend - so the orders are
    scanned and aggregated a single time."""
    require_checkpoint_dir(spark)
    return _profile(spark, data_dir).checkpoint(eager=True)


# --- scans and projections -------------------------------------------------------------------

def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table whole, with its declared schema."""
    return tables.customers(spark, data_dir)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table whole, with its declared schema."""
    return tables.orders(spark, data_dir)


def customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers projected to the profile's contact columns."""
    return purchases.customer_contacts(tables.customers(spark, data_dir))


SCAN_CUSTOMERS_SQL = "SELECT id, name, email, created_at FROM crm_customers"
SCAN_ORDERS_SQL = "SELECT id, customer_id, amount, order_date, status FROM shop_orders"
CUSTOMER_CONTACTS_SQL = (
    "SELECT id AS customer_id, name, email, created_at AS registration_date FROM crm_customers"
)

# --- per-customer metrics and the profile ---------------------------------------------------

_METRICS_CTE = """
metrics AS (
    SELECT customer_id,
           COUNT(*) AS order_count,
           SUM(amount) AS total_spent,
           CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_order_value,
           COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
           COUNT(*) FILTER (WHERE status = 'pending') AS pending_orders
    FROM shop_orders
    GROUP BY customer_id
)"""

_PROFILE_CTE = _METRICS_CTE + """,
profile AS (
    SELECT m.*, c.name, c.email, c.created_at AS registration_date,
           CAST(floor(datediff('microsecond', c.created_at, TIMESTAMP '2025-01-01 00:00:00')
                      / 86400000000) AS BIGINT) AS days_since_registration
    FROM metrics m JOIN crm_customers c ON m.customer_id = c.id
),
scored AS (
    SELECT p.*,
           CASE WHEN mx.max_total = 0 THEN NULL ELSE
           (CAST(order_count AS DOUBLE) * 0.3e0
            + CAST(total_spent AS DOUBLE) / CAST(mx.max_total AS DOUBLE) * 0.4e0
            + CAST(completed_orders AS DOUBLE) / CAST(order_count AS DOUBLE) * 0.3e0) * 100e0
           END AS engagement_score
    FROM profile p, (SELECT MAX(total_spent) AS max_total FROM profile) mx
)"""


def customer_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, spend, average order value and completed/pending counts per customer_id
    (null id and unknown ids included)."""
    return purchases.purchase_metrics(tables.orders(spark, data_dir))


CUSTOMER_PURCHASE_METRICS_SQL = "WITH" + _METRICS_CTE + " SELECT * FROM metrics"


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and average order value per customer_id, numbered by spend."""
    return purchases.ranked_order_summary(tables.orders(spark, data_dir))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, order_count, total_spent, avg_order_value,
       ROW_NUMBER() OVER (ORDER BY total_spent DESC NULLS FIRST, customer_id ASC NULLS FIRST) AS position
FROM (SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS total_spent,
             CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_order_value
      FROM shop_orders GROUP BY customer_id) s
"""


def customer_purchase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile: purchase metrics of every customer with orders, plus contacts."""
    return _profile(spark, data_dir)


CUSTOMER_PURCHASE_ANALYSIS_SQL = "WITH" + _METRICS_CTE + """
SELECT m.*, c.name, c.email, c.created_at AS registration_date
FROM metrics m JOIN crm_customers c ON m.customer_id = c.id
"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer is null or unknown, with the reason the profile drops them."""
    return purchases.orphan_orders(tables.orders(spark, data_dir), tables.customers(spark, data_dir))


ORPHAN_ORDERS_SQL = """
SELECT o.id, o.customer_id, o.amount, o.order_date, o.status,
       CASE WHEN o.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT id FROM crm_customers)
"""

# --- value measures ---------------------------------------------------------------------------


def customer_tenure(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Whole days from registration to ``as_of`` for each profile customer."""
    return valuation.with_tenure(_profile(spark, data_dir), as_of).select(
        "customer_id", "registration_date", "days_since_registration"
    )


CUSTOMER_TENURE_SQL = "WITH" + _PROFILE_CTE + """
SELECT customer_id, registration_date, days_since_registration FROM profile
"""


def customer_daily_value(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Spend per day since registration, numbered from the highest (nulls last)."""
    valued = valuation.with_daily_value(valuation.with_tenure(_profile(spark, data_dir), as_of)).select(
        "customer_id", "name", "total_spent", "days_since_registration", "daily_value"
    )
    return with_global_position(
        valued, [F.col("daily_value").desc_nulls_last(), F.col("customer_id").asc()]
    )


CUSTOMER_DAILY_VALUE_SQL = "WITH" + _PROFILE_CTE + """,
valued AS (
    SELECT customer_id, name, total_spent, days_since_registration,
           CASE WHEN days_since_registration = 0 THEN NULL
                ELSE CAST(total_spent AS DOUBLE) / days_since_registration END AS daily_value
    FROM profile
)
SELECT *, ROW_NUMBER() OVER (ORDER BY daily_value DESC NULLS LAST, customer_id) AS position FROM valued
"""


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend segment of each profile customer (tiers 300 and 200)."""
    return valuation.with_segment(_profile(spark, data_dir)).select("customer_id", "total_spent", "segment")


_SEGMENT_EXPR = """CASE WHEN total_spent >= 300 THEN 'High Value'
                WHEN total_spent >= 200 THEN 'Medium Value' ELSE 'Low Value' END"""

CUSTOMER_SEGMENTS_SQL = "WITH" + _PROFILE_CTE + f"""
SELECT customer_id, total_spent, {_SEGMENT_EXPR} AS segment FROM profile
"""


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.with_segment(_profile(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: description, rank, counts and rounded spend and order statistics."""
    return _stats(_segmented(spark, data_dir))


_SEGMENTED_CTE = "WITH" + _PROFILE_CTE + f""",
segmented AS (SELECT *, {_SEGMENT_EXPR} AS segment FROM profile),
tiers(segment, description, tier_rank) AS (VALUES
    ('High Value', 'Spent $300 or more', 1),
    ('Medium Value', 'Spent $200-$299', 2),
    ('Low Value', 'Spent less than $200', 3)),
stats AS (
    SELECT s.segment, t.description, CAST(t.tier_rank AS INTEGER) AS tier_rank,
           COUNT(*) AS customer_count,
           round_even(COALESCE(CAST(SUM(total_spent) AS DOUBLE), 0) * 100, 0) / 100 AS total_spent_sum,
           round_even(CAST(SUM(total_spent) AS DOUBLE) / NULLIF(COUNT(total_spent), 0) * 100, 0) / 100
               AS total_spent_mean,
           round_even(CAST(MIN(total_spent) AS DOUBLE) * 100, 0) / 100 AS total_spent_min,
           round_even(CAST(MAX(total_spent) AS DOUBLE) * 100, 0) / 100 AS total_spent_max,
           CAST(SUM(order_count) AS BIGINT) AS order_count_sum,
           round_even(CAST(SUM(order_count) AS DOUBLE) / COUNT(order_count) * 100, 0) / 100 AS order_count_mean
    FROM segmented s JOIN tiers t ON s.segment = t.segment
    GROUP BY s.segment, t.description, t.tier_rank
)"""

SEGMENT_STATS_SQL = _SEGMENTED_CTE + " SELECT * FROM stats"


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment with percentage share, largest first."""
    return _distribution(_segmented(spark, data_dir))


SEGMENT_DISTRIBUTION_SQL = _SEGMENTED_CTE + """,
counts AS (SELECT s.segment, t.tier_rank, COUNT(*) AS customer_count
           FROM segmented s JOIN tiers t ON s.segment = t.segment GROUP BY s.segment, t.tier_rank)
SELECT segment, customer_count,
       100 * CAST(customer_count AS DOUBLE) / SUM(customer_count) OVER () AS share_pct,
       ROW_NUMBER() OVER (ORDER BY customer_count DESC, tier_rank) AS position
FROM counts
"""


def segment_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable summary lines per segment, in High, Medium, Low order."""
    return _summary_lines(_stats(_segmented(spark, data_dir)))


def spend_relative_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile customer's spend as a fraction of the largest spend in the profile."""
    return valuation.with_spend_ratio(_profile_once(spark, data_dir)).select(
        "customer_id", "total_spent", "max_total_spent", "spend_ratio"
    )


SPEND_RELATIVE_TO_MAX_SQL = "WITH" + _PROFILE_CTE + """
SELECT customer_id, total_spent, mx.max_total AS max_total_spent,
       CASE WHEN mx.max_total = 0 THEN NULL
            ELSE CAST(total_spent AS DOUBLE) / CAST(mx.max_total AS DOUBLE) END AS spend_ratio
FROM profile, (SELECT MAX(total_spent) AS max_total FROM profile) mx
"""


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement score of every profile customer."""
    return valuation.with_engagement(_profile_once(spark, data_dir)).select(
        "customer_id", "order_count", "total_spent", "completed_orders", "engagement_score"
    )


ENGAGEMENT_SCORES_SQL = "WITH" + _PROFILE_CTE + """
SELECT customer_id, order_count, total_spent, completed_orders, engagement_score FROM scored
"""


def coupon_eligibility(
    spark: SparkSession, data_dir: str, threshold: float = valuation.DEFAULT_COUPON_THRESHOLD
) -> DataFrame:
    """Customers whose engagement score is above ``threshold``, highest first."""
    eligible = valuation.coupon_candidates(valuation.with_engagement(_profile_once(spark, data_dir)), threshold)
    return with_global_position(
        eligible.select("customer_id", "name", "email", "engagement_score"),
        [F.col("engagement_score").desc(), F.col("customer_id").asc()],
    )


COUPON_ELIGIBILITY_SQL = "WITH" + _PROFILE_CTE + """
SELECT customer_id, name, email, engagement_score,
       ROW_NUMBER() OVER (ORDER BY engagement_score DESC, customer_id) AS position
FROM scored WHERE engagement_score > 90
"""


def coupon_contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable contact and score lines for coupon-eligible customers."""
    return coupon_eligibility(spark, data_dir).select(
        "customer_id",
        contact_label(F.col("name"), F.col("email")).alias("contact"),
        F.concat(F.lit("engagement score: "), F.format_string("%.1f", F.col("engagement_score"))).alias(
            "score_line"
        ),
        "position",
    )


def metric_correlation(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Pearson correlations of five profile metrics, long form (25 rows)."""
    return correlation_matrix(valuation.with_tenure(_profile(spark, data_dir), as_of))


def customer_value_profile(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    """Purchase metrics, tenure, daily value, segment and engagement score per profile customer."""
    return value_profile(_profile_once(spark, data_dir), as_of)


def value_profile(profile: DataFrame, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    enriched = valuation.with_engagement(
        valuation.with_segment(valuation.with_daily_value(valuation.with_tenure(profile, as_of)))
    )
    return enriched.select(
        "customer_id",
        "order_count",
        "total_spent",
        "avg_order_value",
        "completed_orders",
        "pending_orders",
        "days_since_registration",
        "daily_value",
        "segment",
        "engagement_score",
    )


CUSTOMER_VALUE_PROFILE_SQL = "WITH" + _PROFILE_CTE + f"""
SELECT customer_id, order_count, total_spent, avg_order_value, completed_orders, pending_orders,
       days_since_registration,
       CASE WHEN days_since_registration = 0 THEN NULL
            ELSE CAST(total_spent AS DOUBLE) / days_since_registration END AS daily_value,
       {_SEGMENT_EXPR} AS segment,
       engagement_score
FROM scored
"""

COUPON_CONTACT_LINES_SQL = "WITH" + _PROFILE_CTE + """
SELECT customer_id,
       COALESCE(name, '') || ' (' || COALESCE(email, '') || ')' AS contact,
       'engagement score: ' || printf('%.1f', engagement_score) AS score_line,
       ROW_NUMBER() OVER (ORDER BY engagement_score DESC, customer_id) AS position
FROM scored WHERE engagement_score > 90
"""

METRIC_CORRELATION_SQL = "WITH" + _PROFILE_CTE + """,
names(metric, k) AS (VALUES ('order_count', 1), ('total_spent', 2), ('avg_order_value', 3),
                            ('completed_orders', 4), ('days_since_registration', 5)),
long AS (
    SELECT p.customer_id, n.metric,
           CASE n.k WHEN 1 THEN CAST(order_count AS DOUBLE) WHEN 2 THEN CAST(total_spent AS DOUBLE)
                    WHEN 3 THEN avg_order_value WHEN 4 THEN CAST(completed_orders AS DOUBLE)
                    ELSE CAST(days_since_registration AS DOUBLE) END AS v
    FROM profile p, names n
),
pairs AS (
    SELECT a.metric AS metric_x, b.metric AS metric_y, corr(a.v, b.v) AS c
    FROM long a JOIN long b ON a.customer_id = b.customer_id
    GROUP BY a.metric, b.metric
)
SELECT metric_x, metric_y,
       CASE WHEN c IS NULL OR isnan(c) OR isinf(c) THEN NULL
            WHEN metric_x = metric_y THEN 1.0
            ELSE c END AS corr
FROM pairs
"""


# Rank error of the spend percentiles: one in so many customers of a segment.
PERCENTILE_ACCURACY = 10_000


def customer_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of spend per segment, each the spend of a customer whose rank is
    off by 0.01% of the segment at most."""
    share = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        valuation.with_segment(_profile(spark, data_dir))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            *(F.percentile_approx("total_spent", p, PERCENTILE_ACCURACY).alias(name) for name, p in share.items()),
        )
    )


def customer_first_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each customer's registration to the first order, and on every row the percentage
    of customers who ordered on their first day.

    The gaps are stored once, a row a customer: the share and the rows both read them, not the orders again.
    """
    require_checkpoint_dir(spark)
    orders = tables.orders(spark, data_dir).groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    customers = tables.customers(spark, data_dir).select(F.col("id").alias("customer_id"), F.col("created_at").alias("registration_date"))
    gaps = customers.join(orders, "customer_id").withColumn(
        "days_to_first_order", whole_days_between(F.col("registration_date"), F.col("first_order_date"))
    ).checkpoint()
    first_day = F.count_if(F.col("days_to_first_order") == 0) * F.lit(100.0)
    share = gaps.agg(F.try_divide(first_day, F.count("days_to_first_order")).alias("first_day_share_pct"))
    return gaps.crossJoin(F.broadcast(share)).select(
        "customer_id", "registration_date", "first_order_date", "days_to_first_order", "first_day_share_pct"
    )


CUSTOMER_FIRST_ORDER_GAP_SQL = """
WITH gaps AS (
  SELECT c.id AS customer_id, c.created_at AS registration_date, min(o.order_date) AS first_order_date
  FROM crm_customers c JOIN shop_orders o ON o.customer_id = c.id GROUP BY 1, 2
), days AS (
  SELECT *, CAST(floor((epoch_us(first_order_date) - epoch_us(registration_date)) / 86400000000) AS BIGINT) AS days FROM gaps
)
SELECT customer_id, registration_date, first_order_date, days AS days_to_first_order,
       100.0 * count(*) FILTER (days = 0) OVER () / nullif(count(days) OVER (), 0) AS first_day_share_pct
FROM days
"""


def write_account_map(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the map from every account to its person at ``path`` and return it read back."""
    persons.account_map(tables.customers(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merged_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase metrics per person: accounts that share an email address count as one."""
    accounts = write_account_map(spark, data_dir, run_folder(spark, "persons") + "/account_map")
    return persons.person_profile(tables.orders(spark, data_dir), accounts)


MERGED_CUSTOMER_PROFILE_SQL = f"""
WITH accounts AS (SELECT id, nullif(lower(trim(email, ' ')), '') AS email FROM crm_customers),
persons AS (SELECT id, email, CASE WHEN email IS NULL THEN id ELSE MIN(id) OVER (PARTITION BY email) END AS person_id FROM accounts),
sizes AS (SELECT person_id, any_value(email) AS email, COUNT(*) AS accounts FROM persons GROUP BY 1)
SELECT person_id, s.email, s.accounts, COUNT(*) AS order_count, SUM(amount) AS total_spent,
       COUNT(*) FILTER (status = 'completed') AS completed_orders, {_SEGMENT_EXPR} AS segment
FROM shop_orders o JOIN persons p ON o.customer_id = p.id JOIN sizes s USING (person_id)
GROUP BY person_id, s.email, s.accounts
"""


# --- forecast ---------------------------------------------------------------------------------


def reorder_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """The chance that each customer orders again within 90 days from ``cutoff``, learned from earlier orders
    only, and whether they did."""
    require_checkpoint_dir(spark)
    time = dt.datetime.fromisoformat(cutoff)
    history = customer_history(tables.orders(spark, data_dir), tables.customers(spark, data_dir), time).checkpoint()
    return history.select("customer_id", "past_orders", reorder_chance(history, time).alias("probability"), "ordered_again")
