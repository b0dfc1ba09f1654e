"""Sales reports over the dealer's star schema.

Every report starts from the *current* orders: the raw order feed carries exact
repeats and later corrections, and only the latest-loaded version of an order
counts. Reports are lazy DataFrames; Catalyst plans the joins, aggregates and
windows together and prunes the scan to the columns each report reads.

Scale notes, for order feeds of billions of rows:

* the only shuffle on the full fact table is the one that picks current
  versions (keyed by ``order_id``, which is near unique, so it is not skewed);
* reports aggregate the fact rows by their join keys *before* joining the
  dimensions, so a hot vehicle or fleet customer becomes one pre-aggregated row
  per key instead of a skewed join partition;
* windows (rank, lag, shares) only run on aggregated results whose size is
  bounded by the number of states, makers or quarters;
* no join is hinted: ``vehicles`` is a fixed catalog that Spark broadcasts from
  its file statistics, and adaptive execution picks the strategy for ``buyers``
  from the real shuffle sizes.

Each report has a DuckDB statement over the raw tables (``*_SQL``) that states
the same result independently; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquelens.functions.scoring import (FEEDBACK_LABELS, days_between, feedback_rating,
                                          pct_change, pct_half_up)
from torquelens.operators.versions import latest_per_key
from torquelens.session import materialize, scratch_path
from torquelens.sources.tables import SalesTables

MONEY_SUM = "decimal(38,2)"
LEVEL_NAMES = ("very_bad", "bad", "okay", "good", "very_good")

# Common table expression used by the DuckDB statements: current orders.
_CUR = """cur AS (
  SELECT * FROM car_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)"""


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the latest ``loaded_at``."""
    return latest_per_key(orders, "order_id", "loaded_at")


def _revenue(qty: str = "quantity", price: str = "vehicle_price") -> F.Column:
    return F.col(qty) * F.col(price)


def _joined(t: SalesTables, *order_cols: str, buyer_cols=(), vehicle_cols=()) -> DataFrame:
    """Current orders inner-joined to buyers and vehicles, with chosen columns."""
    cur = current_orders(t.orders).select("customer_id", "product_id", *order_cols)
    buyers = t.buyers.select("customer_id", *buyer_cols)
    vehicles = t.vehicles.select("product_id", *vehicle_cols)
    return cur.join(buyers, "customer_id").join(vehicles, "product_id")


def _customer_product_pairs(t: SalesTables) -> DataFrame:
    """Current orders joined to both dimensions, pre-aggregated per customer and product.

    The buyers join only filters (customer_id is its key), so it is a semi join
    on the aggregated pairs; ``orders`` counts the current orders of each pair.
    """
    pairs = (current_orders(t.orders)
             .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(t.buyers.select("customer_id", "state"), "customer_id")
                 .join(t.vehicles.select("product_id", "vehicle_maker"), "product_id"))


def _top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Top k rows by ``measure`` descending; ties at the cut go to the smaller key."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


# --------------------------------------------------------------------------- customers


def customers_by_state(t: SalesTables) -> DataFrame:
    """Customers per state text (exact), null state as its own row, largest first."""
    return (t.buyers.groupBy("state").agg(F.count(F.lit(1)).alias("customer_count"))
                    .orderBy(F.col("customer_count").desc(), F.col("state").asc_nulls_last()))


CUSTOMERS_BY_STATE_SQL = """
SELECT state, count(*)::BIGINT AS customer_count FROM buyers GROUP BY state
ORDER BY customer_count DESC
"""


def top_state_customer_share(t: SalesTables, k: int = 5) -> DataFrame:
    """The k states with most customers and each one's share of those k states."""
    counts = (t.buyers.where(F.col("state").isNotNull())
                      .groupBy("state").agg(F.count(F.lit(1)).alias("customer_count")))
    top = _top_k(counts, "customer_count", "state", k)
    whole = Window.partitionBy()  # k rows at most
    return top.select("state", "customer_count",
                      (F.col("customer_count") * 100.0 / F.sum("customer_count").over(whole))
                      .alias("share_pct"))


TOP_STATE_CUSTOMER_SHARE_SQL = """
WITH c AS (SELECT state, count(*)::BIGINT AS customer_count FROM buyers
           WHERE state IS NOT NULL GROUP BY state ORDER BY customer_count DESC, state LIMIT 5)
SELECT state, customer_count, customer_count * 100.0 / sum(customer_count) OVER () AS share_pct FROM c
"""


# --------------------------------------------------------------------------- feedback


def rating_by_quarter(t: SalesTables) -> DataFrame:
    """Mean 1..5 rating per quarter over orders with an exact feedback label."""
    cur = current_orders(t.orders).select(
        "quarter_number", feedback_rating("customer_feedback").alias("rating"))
    return (cur.where(F.col("quarter_number").isNotNull() & F.col("rating").isNotNull())
               .groupBy("quarter_number").agg(F.avg("rating").alias("avg_rating"))
               .orderBy("quarter_number"))


RATING_BY_QUARTER_SQL = f"""
WITH {_CUR}, r AS (
  SELECT quarter_number, CASE customer_feedback WHEN 'Very Bad' THEN 1 WHEN 'Bad' THEN 2
    WHEN 'Okay' THEN 3 WHEN 'Good' THEN 4 WHEN 'Very Good' THEN 5 END AS rating FROM cur)
SELECT quarter_number, avg(rating)::DOUBLE AS avg_rating FROM r
WHERE quarter_number IS NOT NULL AND rating IS NOT NULL GROUP BY quarter_number ORDER BY 1
"""


def _level_counts(df: DataFrame, feedback: str = "customer_feedback") -> list[F.Column]:
    return [F.count_if(F.col(feedback) == label).alias(f"{name}_count")
            for name, label in zip(LEVEL_NAMES, FEEDBACK_LABELS)]


def feedback_mix(t: SalesTables) -> DataFrame:
    """Per quarter: all current orders, and count and share of each feedback label.

    Shares divide by all orders of the quarter, rated or not, so they need not
    add up to 100.
    """
    cur = current_orders(t.orders).select("quarter_number", "customer_feedback")
    agg = (cur.where(F.col("quarter_number").isNotNull()).groupBy("quarter_number")
              .agg(F.count(F.lit(1)).alias("total_orders"), *_level_counts(cur)))
    pcts = [pct_half_up(F.col(f"{n}_count"), F.col("total_orders")).alias(f"{n}_pct")
            for n in LEVEL_NAMES]
    return agg.select("quarter_number", "total_orders",
                      *[f"{n}_count" for n in LEVEL_NAMES], *pcts).orderBy("quarter_number")


def _sql_pct(c: str, t: str) -> str:
    return f"((20000 * {c} + {t}) // (2 * {t})) / 100.0"


FEEDBACK_MIX_SQL = f"""
WITH {_CUR}, a AS (
  SELECT quarter_number, count(*)::BIGINT AS total_orders,
    count_if(customer_feedback = 'Very Bad')::BIGINT AS very_bad_count,
    count_if(customer_feedback = 'Bad')::BIGINT AS bad_count,
    count_if(customer_feedback = 'Okay')::BIGINT AS okay_count,
    count_if(customer_feedback = 'Good')::BIGINT AS good_count,
    count_if(customer_feedback = 'Very Good')::BIGINT AS very_good_count
  FROM cur WHERE quarter_number IS NOT NULL GROUP BY quarter_number)
SELECT *, {_sql_pct('very_bad_count', 'total_orders')} AS very_bad_pct,
  {_sql_pct('bad_count', 'total_orders')} AS bad_pct,
  {_sql_pct('okay_count', 'total_orders')} AS okay_pct,
  {_sql_pct('good_count', 'total_orders')} AS good_pct,
  {_sql_pct('very_good_count', 'total_orders')} AS very_good_pct
FROM a ORDER BY quarter_number
"""


def feedback_mix_cumulative(t: SalesTables) -> DataFrame:
    """Running totals of the rounded feedback shares, from worst to best label."""
    mix = feedback_mix(t)
    cols, running = [], None
    for name in LEVEL_NAMES:
        running = F.col(f"{name}_pct") if running is None else running + F.col(f"{name}_pct")
        cols.append(running.alias(f"{name}_cum"))
    return mix.select("quarter_number", *cols).orderBy("quarter_number")


FEEDBACK_MIX_CUMULATIVE_SQL = f"""
WITH m AS ({FEEDBACK_MIX_SQL})
SELECT quarter_number, very_bad_pct AS very_bad_cum, very_bad_pct + bad_pct AS bad_cum,
  very_bad_pct + bad_pct + okay_pct AS okay_cum,
  very_bad_pct + bad_pct + okay_pct + good_pct AS good_cum,
  very_bad_pct + bad_pct + okay_pct + good_pct + very_good_pct AS very_good_cum
FROM m ORDER BY quarter_number
"""


# --------------------------------------------------------------------------- makers


def top_makers_by_orders(t: SalesTables, k: int = 5) -> DataFrame:
    """The k makers with the most current orders (joined to both dimensions)."""
    counts = (_customer_product_pairs(t).groupBy("vehicle_maker")
              .agg(F.sum("orders").cast("long").alias("order_count")))
    return _top_k(counts, "order_count", "vehicle_maker", k)


_JOINED = """j AS (SELECT cur.*, b.state, b.credit_card_type, v.vehicle_maker,
    v.vehicle_price AS list_price
  FROM cur JOIN buyers b USING (customer_id) JOIN vehicles v USING (product_id))"""

TOP_MAKERS_BY_ORDERS_SQL = f"""
WITH {_CUR}, {_JOINED}
SELECT vehicle_maker, count(*)::BIGINT AS order_count FROM j GROUP BY vehicle_maker
ORDER BY order_count DESC, vehicle_maker LIMIT 5
"""


def top_makers_by_customers(t: SalesTables, k: int = 5) -> DataFrame:
    """The k makers bought by the most distinct customers."""
    counts = (_customer_product_pairs(t).groupBy("vehicle_maker")
              .agg(F.count_distinct("customer_id").alias("customer_count")))
    return _top_k(counts, "customer_count", "vehicle_maker", k)


TOP_MAKERS_BY_CUSTOMERS_SQL = f"""
WITH {_CUR}, {_JOINED}
SELECT vehicle_maker, count(DISTINCT customer_id)::BIGINT AS customer_count FROM j
GROUP BY vehicle_maker ORDER BY customer_count DESC, vehicle_maker LIMIT 5
"""


def _state_maker_stats(t: SalesTables) -> tuple[DataFrame, DataFrame]:
    """Per (state, maker) distinct customers, and per state orders, customers, rank."""
    pairs = _customer_product_pairs(t).where(F.col("state").isNotNull())
    maker = (pairs.groupBy("state", "vehicle_maker")
                  .agg(F.count_distinct("customer_id").alias("customer_count")))
    state = (pairs.groupBy("state")
                  .agg(F.sum("orders").cast("long").alias("state_order_count"),
                       F.count_distinct("customer_id").alias("state_customer_count")))
    # One row per state: an unpartitioned rank over at most a few hundred rows.
    state = state.withColumn(
        "state_rank", F.rank().over(Window.orderBy(F.col("state_customer_count").desc())))
    return maker, state


def _top_makers(maker: DataFrame) -> DataFrame:
    best = Window.partitionBy("state")
    return (maker.withColumn("__best", F.max("customer_count").over(best))
                 .where(F.col("customer_count") == F.col("__best")).drop("__best"))


def preferred_maker_by_state(t: SalesTables) -> DataFrame:
    """Per state: makers preferred by the most distinct customers, with the state's rank.

    ``top_makers`` lists every tied maker, sorted, joined by ', ' (a state has
    at most as many makers as the catalog). ``state_order_count`` counts the
    state's joined orders and ``state_rank`` ranks states by distinct customers.
    """
    maker, state = _state_maker_stats(t)
    top = (_top_makers(maker).groupBy("state")
           .agg(F.array_join(F.sort_array(F.collect_list("vehicle_maker")), ", ")
                .alias("top_makers"),
                F.max("customer_count").alias("maker_customer_count")))
    return (top.join(state, "state")
               .select("state", "top_makers", "maker_customer_count", "state_order_count",
                       "state_customer_count", "state_rank")
               .orderBy("state_rank", "state"))


_STATE_MAKER = f"""{_CUR}, {_JOINED},
sm AS (SELECT state, vehicle_maker, count(DISTINCT customer_id)::BIGINT AS customer_count
       FROM j WHERE state IS NOT NULL GROUP BY state, vehicle_maker),
st AS (SELECT state, count(*)::BIGINT AS state_order_count,
         count(DISTINCT customer_id)::BIGINT AS state_customer_count
       FROM j WHERE state IS NOT NULL GROUP BY state),
sr AS (SELECT *, (rank() OVER (ORDER BY state_customer_count DESC))::INTEGER AS state_rank FROM st),
top AS (SELECT * FROM sm QUALIFY customer_count = max(customer_count) OVER (PARTITION BY state))"""

PREFERRED_MAKER_BY_STATE_SQL = f"""
WITH {_STATE_MAKER}
SELECT top.state, string_agg(vehicle_maker, ', ' ORDER BY vehicle_maker) AS top_makers,
  max(customer_count) AS maker_customer_count, any_value(state_order_count) AS state_order_count,
  any_value(state_customer_count) AS state_customer_count, any_value(state_rank) AS state_rank
FROM top JOIN sr USING (state) GROUP BY top.state ORDER BY state_rank, state
"""


def preferred_maker_rows(t: SalesTables) -> DataFrame:
    """One row per state and tied top maker, with its customer count and the state rank."""
    maker, state = _state_maker_stats(t)
    return (_top_makers(maker).join(state.select("state", "state_rank"), "state")
            .select("state", "vehicle_maker", "customer_count", "state_rank")
            .orderBy("state_rank", "state", "vehicle_maker"))


PREFERRED_MAKER_ROWS_SQL = f"""
WITH {_STATE_MAKER}
SELECT state, vehicle_maker, customer_count, state_rank FROM top JOIN sr USING (state)
ORDER BY state_rank, state, vehicle_maker
"""


def preferred_maker_matrix(t: SalesTables) -> DataFrame:
    """preferred_maker_rows as a state-by-maker matrix of customer counts, 0 where absent.

    The maker columns are the distinct top makers; their number is bounded by
    the vehicle catalog, so the pivot stays narrow however many orders arrive.
    """
    rows = preferred_maker_rows(t)
    return (rows.groupBy("state", "state_rank").pivot("vehicle_maker")
                .agg(F.first("customer_count")).fillna(0).orderBy("state_rank", "state"))


# --------------------------------------------------------------------------- quarters


def orders_by_quarter(t: SalesTables) -> DataFrame:
    """Current orders per quarter, null quarter included."""
    return (current_orders(t.orders).groupBy("quarter_number")
            .agg(F.count(F.lit(1)).alias("order_count")).orderBy("quarter_number"))


ORDERS_BY_QUARTER_SQL = f"""
WITH {_CUR}
SELECT quarter_number, count(*)::BIGINT AS order_count FROM cur GROUP BY quarter_number
ORDER BY quarter_number
"""


def _quarterly(t: SalesTables) -> DataFrame:
    cur = current_orders(t.orders).where(F.col("quarter_number").isNotNull())
    return (cur.groupBy("quarter_number")
               .agg(F.sum(_revenue()).cast(MONEY_SUM).alias("revenue"),
                    F.count(F.lit(1)).alias("order_count")))


def revenue_qoq(t: SalesTables) -> DataFrame:
    """Order-price revenue per quarter with the previous quarter's and the change."""
    by_q = Window.orderBy("quarter_number")  # at most four rows
    return (_quarterly(t)
            .withColumn("prev_revenue", F.lag("revenue").over(by_q))
            .select("quarter_number", "revenue", "prev_revenue",
                    pct_change(F.col("revenue"), F.col("prev_revenue")).alias("pct_change"))
            .orderBy("quarter_number"))


_QUARTERLY = f"""{_CUR},
q AS (SELECT quarter_number, sum(quantity * vehicle_price)::DECIMAL(38,2) AS revenue,
        count(*)::BIGINT AS order_count FROM cur WHERE quarter_number IS NOT NULL
      GROUP BY quarter_number)"""

REVENUE_QOQ_SQL = f"""
WITH {_QUARTERLY}, l AS (
  SELECT quarter_number, revenue, lag(revenue) OVER (ORDER BY quarter_number) AS prev_revenue FROM q)
SELECT quarter_number, revenue, prev_revenue,
  CASE WHEN prev_revenue <> 0 THEN (revenue::DOUBLE - prev_revenue::DOUBLE) / prev_revenue::DOUBLE * 100 END
    AS pct_change
FROM l ORDER BY quarter_number
"""


def revenue_order_trend(t: SalesTables) -> DataFrame:
    """Per quarter: revenue and order count, each with its change from the previous quarter."""
    by_q = Window.orderBy("quarter_number")
    q = _quarterly(t)
    return (q.select("quarter_number", "revenue",
                     pct_change(F.col("revenue"), F.lag("revenue").over(by_q))
                     .alias("revenue_pct_change"),
                     "order_count",
                     pct_change(F.col("order_count"), F.lag("order_count").over(by_q))
                     .alias("order_pct_change"))
             .orderBy("quarter_number"))


REVENUE_ORDER_TREND_SQL = f"""
WITH {_QUARTERLY}, l AS (
  SELECT *, lag(revenue) OVER w AS pr, lag(order_count) OVER w AS po FROM q
  WINDOW w AS (ORDER BY quarter_number))
SELECT quarter_number, revenue,
  CASE WHEN pr <> 0 THEN (revenue::DOUBLE - pr::DOUBLE) / pr::DOUBLE * 100 END AS revenue_pct_change,
  order_count,
  CASE WHEN po <> 0 THEN (order_count::DOUBLE - po::DOUBLE) / po::DOUBLE * 100 END AS order_pct_change
FROM l ORDER BY quarter_number
"""


def discount_by_card_type(t: SalesTables) -> DataFrame:
    """Mean discount of current orders per credit card type, highest first."""
    j = (current_orders(t.orders).select("customer_id", "discount")
         .join(t.buyers.select("customer_id", "credit_card_type"), "customer_id"))
    return (j.groupBy("credit_card_type")
             .agg(F.avg(F.col("discount").cast("double")).alias("avg_discount"))
             .orderBy(F.col("avg_discount").desc_nulls_last(), "credit_card_type"))


DISCOUNT_BY_CARD_TYPE_SQL = f"""
WITH {_CUR}
SELECT credit_card_type, avg(discount::DOUBLE) AS avg_discount
FROM cur JOIN buyers USING (customer_id) GROUP BY credit_card_type ORDER BY avg_discount DESC
"""


def ship_time_by_quarter(t: SalesTables) -> DataFrame:
    """Mean days from order to shipment per quarter; unshipped orders are skipped."""
    cur = current_orders(t.orders).where(F.col("quarter_number").isNotNull())
    return (cur.groupBy("quarter_number")
               .agg(F.avg(days_between("ship_date", "order_date")).alias("avg_ship_days"))
               .orderBy("quarter_number"))


SHIP_TIME_BY_QUARTER_SQL = f"""
WITH {_CUR}
SELECT quarter_number, avg(ship_date - order_date)::DOUBLE AS avg_ship_days FROM cur
WHERE quarter_number IS NOT NULL GROUP BY quarter_number ORDER BY quarter_number
"""


# --------------------------------------------------------------------------- states


def revenue_by_state(t: SalesTables) -> DataFrame:
    """List-price revenue per customer state (null state as its own row), largest first.

    Quantities are summed per product and customer first, so the list price is
    applied once per pair and the fact rows never meet the dimensions unreduced.
    """
    qty = (current_orders(t.orders).groupBy("customer_id", "product_id")
           .agg(F.sum("quantity").alias("quantity")))
    j = (qty.join(t.buyers.select("customer_id", "state"), "customer_id")
            .join(t.vehicles.select("product_id", "vehicle_price"), "product_id"))
    return (j.groupBy("state").agg(F.sum(_revenue()).cast(MONEY_SUM).alias("revenue"))
             .orderBy(F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_last()))


REVENUE_BY_STATE_SQL = f"""
WITH {_CUR}, {_JOINED}
SELECT state, sum(quantity * list_price)::DECIMAL(38,2) AS revenue FROM j GROUP BY state
ORDER BY revenue DESC
"""


def top_state_revenue_share(t: SalesTables, k: int = 10) -> DataFrame:
    """The k non-null states with most list-price revenue and each one's share of them."""
    top = _top_k(revenue_by_state(t).where(F.col("state").isNotNull()), "revenue", "state", k)
    whole = Window.partitionBy()  # k rows at most
    return top.select("state", "revenue",
                      (F.col("revenue").cast("double") * 100.0
                       / F.sum(F.col("revenue").cast("double")).over(whole)).alias("share_pct"))


TOP_STATE_REVENUE_SHARE_SQL = f"""
WITH {_CUR}, {_JOINED},
r AS (SELECT state, sum(quantity * list_price)::DECIMAL(38,2) AS revenue FROM j
      WHERE state IS NOT NULL GROUP BY state ORDER BY revenue DESC, state LIMIT 10)
SELECT state, revenue, revenue::DOUBLE * 100.0 / sum(revenue::DOUBLE) OVER () AS share_pct FROM r
"""


# --------------------------------------------------------------------------- wide extract

TEXT_FEATURES = ("vehicle_maker", "vehicle_model", "vehicle_color", "gender", "job_title",
                 "city", "state", "credit_card_type", "ship_mode", "shipping")
NUMERIC_FEATURES = ("vehicle_model_year", "list_price", "customer_id", "quantity", "order_price",
                    "discount", "revenue", "rating", "ship_days")
FEATURE_COLUMNS = ("order_id", "product_id", "vehicle_maker", "vehicle_model", "vehicle_color",
                   "vehicle_model_year", "list_price", "customer_id", "gender", "job_title", "city",
                   "state", "credit_card_type", "quantity", "order_price", "discount", "ship_mode",
                   "shipping", "revenue", "rating", "ship_days")


def _order_attributes(t: SalesTables) -> DataFrame:
    """Current orders joined to both dimensions with their own rating."""
    cur = current_orders(t.orders).select(
        "order_id", "customer_id", "product_id", "quantity",
        F.col("vehicle_price").alias("order_price"), "discount", "ship_mode", "shipping",
        (F.col("quantity") * F.col("vehicle_price")).alias("revenue"),
        feedback_rating("customer_feedback").alias("own_rating"),
        "customer_feedback", "quarter_number",
        days_between("ship_date", "order_date").alias("ship_days"))
    buyers = t.buyers.select("customer_id", "gender", "job_title", "city", "state",
                             "credit_card_type")
    vehicles = t.vehicles.select("product_id", "vehicle_maker", "vehicle_model", "vehicle_color",
                                 "vehicle_model_year", F.col("vehicle_price").alias("list_price"))
    return cur.join(buyers, "customer_id").join(vehicles, "product_id")


def _product_ratings(t: SalesTables) -> DataFrame:
    """Per product and rating value, how many current orders carry that rating.

    At most five rows per product, so this table is bounded by the catalog.
    """
    rated = (current_orders(t.orders)
             .select("product_id", feedback_rating("customer_feedback").alias("rating"))
             .where(F.col("rating").isNotNull()))
    return rated.groupBy("product_id", "rating").agg(F.count(F.lit(1)).alias("copies"))


def order_features(t: SalesTables, fixed: bool = False) -> DataFrame:
    """Wide extract of order, customer and vehicle attributes with revenue, rating, ship days.

    By default ratings are attached by product, as in the original analysis:
    each order is repeated once for every rated current order of its product
    and takes that order's rating (once with a null rating if there is none),
    so a product with n orders, r of them rated, yields n * max(r, 1) rows.
    The repetition is produced by joining each order to its product's (at most
    five) distinct ratings with their multiplicities and expanding the
    multiplicity, rather than by joining the order table to itself.

    ``fixed=True`` lists each order once with its own rating.
    """
    base = _order_attributes(t)
    if fixed:
        return base.withColumnRenamed("own_rating", "rating").select(*FEATURE_COLUMNS)
    per_value = base.join(_product_ratings(t), "product_id", "left")
    expanded = per_value.withColumn(
        "rating", F.explode_outer(F.array_repeat(F.col("rating"), F.col("copies").cast("int"))))
    return expanded.select(*FEATURE_COLUMNS)


def order_features_fixed(t: SalesTables) -> DataFrame:
    """Each current order once, with its own rating."""
    return order_features(t, fixed=True)


_FEATURES_COLS_SQL = """order_id, product_id, vehicle_maker, vehicle_model, vehicle_color,
  vehicle_model_year, v.vehicle_price AS list_price, customer_id, gender, job_title, city, state,
  credit_card_type, quantity, cur.vehicle_price AS order_price, discount, ship_mode, shipping,
  quantity * cur.vehicle_price AS revenue"""
_RATING_SQL = """CASE customer_feedback WHEN 'Very Bad' THEN 1 WHEN 'Bad' THEN 2 WHEN 'Okay' THEN 3
  WHEN 'Good' THEN 4 WHEN 'Very Good' THEN 5 END"""

ORDER_FEATURES_SQL = f"""
WITH {_CUR}, rn AS (SELECT product_id, ({_RATING_SQL})::INTEGER AS rating FROM cur
                    WHERE ({_RATING_SQL}) IS NOT NULL)
SELECT {_FEATURES_COLS_SQL}, rn.rating, (ship_date - order_date)::INTEGER AS ship_days
FROM cur JOIN buyers b USING (customer_id) JOIN vehicles v USING (product_id)
LEFT JOIN rn ON rn.product_id = cur.product_id
"""

ORDER_FEATURES_FIXED_SQL = f"""
WITH {_CUR}
SELECT {_FEATURES_COLS_SQL}, ({_RATING_SQL})::INTEGER AS rating,
  (ship_date - order_date)::INTEGER AS ship_days
FROM cur JOIN buyers b USING (customer_id) JOIN vehicles v USING (product_id)
"""


def _label_codes(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Replace each text column by its code: rank among its sorted distinct values, from 0.

    All columns' distinct values come from one pass over ``df``; the code table
    holds only distinct values, so it stays small next to the rows it codes.
    """
    values = (df.select(F.inline(F.array(*[
                  F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
                .where(F.col("value").isNotNull()).distinct())
    codes = materialize(values.withColumn(
        "code", F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1))
    out = df
    for c in cols:
        one = codes.where(F.col("column") == c).select(F.col("value").alias(c),
                                                        F.col("code").alias(f"__code_{c}"))
        out = out.join(one, c, "left").drop(c).withColumnRenamed(f"__code_{c}", c)
    return out


CORRELATED_COLUMNS = ("vehicle_model_year", "list_price", "customer_id", "quantity",
                      "order_price", "discount", "revenue", "rating", "ship_days") + TEXT_FEATURES


def order_feature_correlation(t: SalesTables, fixed: bool = False) -> DataFrame:
    """Pearson correlations between the numeric and label-coded columns of the extract.

    Text columns are coded 0..n-1 in sorted order of their distinct values. By
    default the correlations are those of the product-level rating extract
    (``order_features``); they are computed from one row per order weighted by
    its number of copies, plus its product's rating sums, so the repeated rows
    are never built. ``fixed=True`` correlates each order once.
    """
    from torquelens.operators.stats import pearson_matrix

    base = _label_codes(materialize(_order_attributes(t)), TEXT_FEATURES)
    if fixed:
        return pearson_matrix(base.withColumnRenamed("own_rating", "rating"), CORRELATED_COLUMNS)
    shift = 3.0  # centre of the 1..5 scale; keeps the rating sums well conditioned
    bags = (_product_ratings(t).groupBy("product_id").agg(
        F.sum("copies").alias("r_count"),
        F.sum(F.col("copies") * (F.col("rating") - shift)).alias("r_sum"),
        F.sum(F.col("copies") * (F.col("rating") - shift) ** 2).alias("r_sq"),
        F.min(F.col("rating") - shift).alias("r_min"),
        F.max(F.col("rating") - shift).alias("r_max")))
    rows = (base.join(bags, "product_id", "left").fillna(0, ["r_count"])
                .withColumn("copies", F.greatest(F.col("r_count"), F.lit(1))))
    return pearson_matrix(rows, CORRELATED_COLUMNS, "copies", bag="rating",
                          bag_stats=("r_count", "r_sum", "r_sq", "r_min", "r_max"))


def order_feature_correlation_fixed(t: SalesTables) -> DataFrame:
    """Correlations of the extract with each order counted once and its own rating."""
    return order_feature_correlation(t, fixed=True)


# --------------------------------------------------------------------------- overview


def _top_name(revenue: DataFrame, name: str) -> DataFrame:
    """The single name of the lowest quarter's highest revenue (ties by name)."""
    return (revenue.orderBy(F.col("quarter_number").asc_nulls_last(),
                            F.col("revenue").desc_nulls_last(), F.col(name).asc_nulls_last())
                   .limit(1).select(name))


def _top_name_per_quarter(revenue: DataFrame, name: str) -> DataFrame:
    w = Window.partitionBy("quarter_number").orderBy(F.col("revenue").desc_nulls_last(),
                                                      F.col(name).asc_nulls_last())
    return (revenue.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
                   .select("quarter_number", name))


def quarterly_overview(t: SalesTables, fixed: bool = False) -> DataFrame:
    """Per quarter over rated orders: count, list-price revenue, feedback shares, means.

    Shares divide by the quarter's rated orders. The top maker and top state
    are, by default, one value repeated on every row (the highest list-price
    revenue of the earliest quarter), as the original report computed them;
    ``fixed=True`` picks them within each quarter, skipping a null state.
    """
    cur = current_orders(t.orders).select(
        "customer_id", "product_id", "quantity", "discount", "quarter_number",
        feedback_rating("customer_feedback").alias("rating"),
        days_between("ship_date", "order_date").alias("ship_days"))
    rated = cur.where(F.col("rating").isNotNull() & F.col("quarter_number").isNotNull())
    shares = (rated.groupBy("quarter_number")
                   .agg(F.count(F.lit(1)).alias("__rated"),
                        *[F.count_if(F.col("rating") == i + 1).alias(f"__{n}")
                          for i, n in enumerate(LEVEL_NAMES)])
                   .select("quarter_number",
                           *[pct_half_up(F.col(f"__{n}"), F.col("__rated")).alias(f"{n}_pct")
                             for n in LEVEL_NAMES]))
    prices = t.vehicles.select("product_id", "vehicle_maker", F.col("vehicle_price").alias("lp"))
    metrics = (rated.join(prices, "product_id").groupBy("quarter_number")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum(F.col("quantity") * F.col("lp")).cast(MONEY_SUM).alias("revenue"),
                         F.avg("ship_days").alias("avg_ship_days"),
                         F.avg("rating").alias("avg_rating"),
                         F.avg(F.col("discount").cast("double")).alias("avg_discount")))
    sold = cur.join(prices, "product_id")
    maker_rev = (sold.groupBy("quarter_number", "vehicle_maker")
                     .agg(F.sum(F.col("quantity") * F.col("lp")).alias("revenue")))
    state_rev = (sold.join(t.buyers.select("customer_id", "state"), "customer_id")
                     .groupBy("quarter_number", "state")
                     .agg(F.sum(F.col("quantity") * F.col("lp")).alias("revenue")))
    out = metrics.join(shares, "quarter_number")
    if fixed:
        state_rev = state_rev.where(F.col("state").isNotNull())
        out = (out.join(_top_name_per_quarter(maker_rev, "vehicle_maker"), "quarter_number", "left")
                  .join(_top_name_per_quarter(state_rev, "state"), "quarter_number", "left"))
    else:
        # Two one-row results attached to every quarter row.
        out = (out.crossJoin(F.broadcast(_top_name(maker_rev, "vehicle_maker")))
                  .crossJoin(F.broadcast(_top_name(state_rev, "state"))))
    return out.select("quarter_number", "order_count", "revenue",
                      *[f"{n}_pct" for n in LEVEL_NAMES], "avg_ship_days", "avg_rating",
                      F.col("vehicle_maker").alias("top_vehicle_maker"),
                      F.col("state").alias("top_state"), "avg_discount").orderBy("quarter_number")


def quarterly_overview_fixed(t: SalesTables) -> DataFrame:
    """The quarterly overview with top maker and state chosen within each quarter."""
    return quarterly_overview(t, fixed=True)


_OVERVIEW_BASE = f"""{_CUR},
r AS (SELECT *, ({_RATING_SQL}) AS rating FROM cur),
rated AS (SELECT * FROM r WHERE rating IS NOT NULL AND quarter_number IS NOT NULL),
shares AS (SELECT quarter_number, count(*) AS n,
    count_if(rating = 1) AS c1, count_if(rating = 2) AS c2, count_if(rating = 3) AS c3,
    count_if(rating = 4) AS c4, count_if(rating = 5) AS c5 FROM rated GROUP BY quarter_number),
m AS (SELECT quarter_number, count(*)::BIGINT AS order_count,
    sum(quantity * v.vehicle_price)::DECIMAL(38,2) AS revenue,
    avg(ship_date - order_date)::DOUBLE AS avg_ship_days, avg(rating)::DOUBLE AS avg_rating,
    avg(discount::DOUBLE) AS avg_discount
  FROM rated JOIN vehicles v USING (product_id) GROUP BY quarter_number),
mr AS (SELECT quarter_number, vehicle_maker, sum(quantity * v.vehicle_price) AS revenue
  FROM cur JOIN vehicles v USING (product_id) GROUP BY ALL),
sr AS (SELECT quarter_number, state, sum(quantity * v.vehicle_price) AS revenue
  FROM cur JOIN vehicles v USING (product_id) JOIN buyers USING (customer_id) GROUP BY ALL)"""

_OVERVIEW_COLS = f"""m.quarter_number, order_count, revenue, {_sql_pct('c1', 'n')} AS very_bad_pct,
  {_sql_pct('c2', 'n')} AS bad_pct, {_sql_pct('c3', 'n')} AS okay_pct,
  {_sql_pct('c4', 'n')} AS good_pct, {_sql_pct('c5', 'n')} AS very_good_pct,
  avg_ship_days, avg_rating, tm.vehicle_maker AS top_vehicle_maker, ts.state AS top_state,
  avg_discount"""

QUARTERLY_OVERVIEW_SQL = f"""
WITH {_OVERVIEW_BASE},
tm AS (SELECT vehicle_maker FROM mr ORDER BY quarter_number NULLS LAST, revenue DESC NULLS LAST,
       vehicle_maker NULLS LAST LIMIT 1),
ts AS (SELECT state FROM sr ORDER BY quarter_number NULLS LAST, revenue DESC NULLS LAST,
       state NULLS LAST LIMIT 1)
SELECT {_OVERVIEW_COLS}
FROM m JOIN shares s USING (quarter_number) CROSS JOIN tm CROSS JOIN ts ORDER BY 1
"""

QUARTERLY_OVERVIEW_FIXED_SQL = f"""
WITH {_OVERVIEW_BASE},
tm AS (SELECT quarter_number, vehicle_maker FROM mr QUALIFY row_number() OVER
       (PARTITION BY quarter_number ORDER BY revenue DESC NULLS LAST, vehicle_maker) = 1),
ts AS (SELECT quarter_number, state FROM sr WHERE state IS NOT NULL QUALIFY row_number() OVER
       (PARTITION BY quarter_number ORDER BY revenue DESC NULLS LAST, state) = 1)
SELECT {_OVERVIEW_COLS}
FROM m JOIN shares s USING (quarter_number) LEFT JOIN tm USING (quarter_number)
LEFT JOIN ts USING (quarter_number) ORDER BY 1
"""


# --------------------------------------------------------------------------- totals


def business_totals(t: SalesTables, fixed: bool = False) -> DataFrame:
    """One row: order-price revenue, orders, customers, mean ship days and rating, % good.

    By default ratings are attached by product, as in the original analysis,
    so each order counts once per rated order of its product; the totals are
    computed from per-order weights and per-product rating sums instead of
    building the repeated rows. ``fixed=True`` counts each order once with its
    own rating.
    """
    cur = (current_orders(t.orders)
           .join(t.vehicles.select("product_id"), "product_id")
           .select("product_id", "customer_id",
                   (F.col("quantity") * F.col("vehicle_price")).alias("rev"),
                   days_between("ship_date", "order_date").alias("days"),
                   feedback_rating("customer_feedback").alias("own_rating"),
                   F.col("customer_feedback").isin("Good", "Very Good").alias("good")))
    if fixed:
        rows = cur.select("*", F.lit(1).alias("w"), F.col("own_rating").alias("r_sum"),
                          F.col("own_rating").isNotNull().cast("int").alias("r_count"))
    else:
        ratings = (_product_ratings(t).groupBy("product_id")
                   .agg(F.sum("copies").alias("r_count"),
                        F.sum(F.col("copies") * F.col("rating")).alias("r_sum")))
        rows = (cur.join(ratings, "product_id", "left").fillna(0, ["r_count"])
                   .withColumn("w", F.greatest(F.col("r_count"), F.lit(1))))
    w = F.col("w")
    return rows.agg(
        F.sum(F.col("rev") * w).cast(MONEY_SUM).alias("total_revenue"),
        F.sum(w).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        (F.sum(F.col("days") * w) / F.sum(F.when(F.col("days").isNotNull(), w))
         ).cast("double").alias("avg_ship_days"),
        (F.sum("r_sum") / F.sum(F.when(F.col("r_count") > 0, F.col("r_count")))
         ).cast("double").alias("avg_rating"),
        (F.sum(F.when(F.col("good"), w).otherwise(0)) * 100.0 / F.sum(w)).alias("pct_good"))


def business_totals_fixed(t: SalesTables) -> DataFrame:
    """Business totals with each order counted once and its own rating."""
    return business_totals(t, fixed=True)


BUSINESS_TOTALS_SQL = f"""
WITH {_CUR}, rn AS (SELECT product_id, ({_RATING_SQL}) AS rating FROM cur
                    WHERE ({_RATING_SQL}) IS NOT NULL)
SELECT sum(quantity * cur.vehicle_price)::DECIMAL(38,2) AS total_revenue,
  count(*)::BIGINT AS total_orders, count(DISTINCT customer_id)::BIGINT AS total_customers,
  avg(ship_date - order_date)::DOUBLE AS avg_ship_days, avg(rn.rating)::DOUBLE AS avg_rating,
  count_if(customer_feedback IN ('Good', 'Very Good')) * 100.0 / count(*) AS pct_good
FROM cur JOIN vehicles v USING (product_id) LEFT JOIN rn ON rn.product_id = cur.product_id
"""

BUSINESS_TOTALS_FIXED_SQL = f"""
WITH {_CUR}
SELECT sum(quantity * cur.vehicle_price)::DECIMAL(38,2) AS total_revenue,
  count(*)::BIGINT AS total_orders, count(DISTINCT customer_id)::BIGINT AS total_customers,
  avg(ship_date - order_date)::DOUBLE AS avg_ship_days, avg({_RATING_SQL})::DOUBLE AS avg_rating,
  count_if(customer_feedback IN ('Good', 'Very Good')) * 100.0 / count(*) AS pct_good
FROM cur JOIN vehicles v USING (product_id)
"""


# --------------------------------------------------------------------------- makers by quarter


def maker_consistency(t: SalesTables, fixed: bool = False) -> DataFrame:
    """Per maker: order-price revenue, orders and change for each quarter, totals, mean change.

    By default totals are null when any quarter is absent and the mean change
    divides by ``4 - z1 + z2 + z3 + z4`` (zi = 1 when quarter i's change is
    null or 0), reproducing the original report's formula; ``fixed=True`` sums
    the quarters present and averages the known changes.
    """
    cur = current_orders(t.orders).where(F.col("quarter_number").isNotNull())
    by_mq = (cur.join(t.vehicles.select("product_id", "vehicle_maker"), "product_id")
                .groupBy("vehicle_maker", "quarter_number")
                .agg(F.sum(_revenue()).cast(MONEY_SUM).alias("revenue"),
                     F.count(F.lit(1)).alias("orders")))
    prev = F.lag("revenue").over(Window.partitionBy("vehicle_maker").orderBy("quarter_number"))
    by_mq = by_mq.withColumn("change", pct_change(F.col("revenue"), prev))
    q = F.col("quarter_number")
    wide = by_mq.groupBy("vehicle_maker").agg(*[
        F.max(F.when(q == i, F.col(m))).alias(f"q{i}_{name}")
        for i in range(1, 5) for m, name in (("revenue", "revenue"), ("orders", "orders"),
                                             ("change", "change"))])
    revs = [F.col(f"q{i}_revenue") for i in range(1, 5)]
    ords = [F.col(f"q{i}_orders") for i in range(1, 5)]
    chg = [F.col(f"q{i}_change") for i in range(1, 5)]
    if fixed:
        def present_sum(cols):
            total = None
            for c in cols:
                total = F.coalesce(c, F.lit(0)) if total is None else total + F.coalesce(c, F.lit(0))
            any_present = F.greatest(*[c.isNotNull().cast("int") for c in cols]) == 1
            return F.when(any_present, total)
        total_rev = present_sum(revs).cast(MONEY_SUM)
        total_ord = present_sum(ords).cast("long")
        known = sum((c.isNotNull().cast("int") for c in chg[1:]), chg[0].isNotNull().cast("int"))
        change_sum = sum((F.coalesce(c, F.lit(0.0)) for c in chg[1:]), F.coalesce(chg[0], F.lit(0.0)))
        avg_change = F.when(known > 0, change_sum / known)
    else:
        total_rev = (revs[0] + revs[1] + revs[2] + revs[3]).cast(MONEY_SUM)
        total_ord = (ords[0] + ords[1] + ords[2] + ords[3]).cast("long")
        z = [(F.coalesce(c, F.lit(0.0)) == 0).cast("int") for c in chg]
        divisor = F.lit(4) - z[0] + z[1] + z[2] + z[3]
        change_sum = sum((F.coalesce(c, F.lit(0.0)) for c in chg[1:]), F.coalesce(chg[0], F.lit(0.0)))
        avg_change = F.when(divisor != 0, change_sum / divisor)
    cols = [f"q{i}_{n}" for i in range(1, 5) for n in ("revenue", "orders", "change")]
    return (wide.select("vehicle_maker", *cols, total_rev.alias("total_revenue"),
                        total_ord.alias("total_orders"), avg_change.alias("avg_revenue_change"))
                .orderBy(F.col("total_revenue").desc_nulls_last(), "vehicle_maker"))


def maker_consistency_fixed(t: SalesTables) -> DataFrame:
    """Maker consistency with totals over present quarters and the mean of known changes."""
    return maker_consistency(t, fixed=True)


_MAKER_BASE = f"""{_CUR},
mq AS (SELECT vehicle_maker, quarter_number, sum(quantity * cur.vehicle_price)::DECIMAL(38,2) AS revenue,
         count(*)::BIGINT AS orders
       FROM cur JOIN vehicles v USING (product_id) WHERE quarter_number IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY vehicle_maker ORDER BY quarter_number) AS prev FROM mq),
c2 AS (SELECT *, CASE WHEN prev <> 0 THEN (revenue::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100 END
         AS change FROM c),
p AS (SELECT vehicle_maker,
  max(revenue) FILTER (quarter_number = 1) AS q1_revenue, max(orders) FILTER (quarter_number = 1) AS q1_orders,
  max(change) FILTER (quarter_number = 1) AS q1_change,
  max(revenue) FILTER (quarter_number = 2) AS q2_revenue, max(orders) FILTER (quarter_number = 2) AS q2_orders,
  max(change) FILTER (quarter_number = 2) AS q2_change,
  max(revenue) FILTER (quarter_number = 3) AS q3_revenue, max(orders) FILTER (quarter_number = 3) AS q3_orders,
  max(change) FILTER (quarter_number = 3) AS q3_change,
  max(revenue) FILTER (quarter_number = 4) AS q4_revenue, max(orders) FILTER (quarter_number = 4) AS q4_orders,
  max(change) FILTER (quarter_number = 4) AS q4_change
  FROM c2 GROUP BY vehicle_maker)"""
_MAKER_COLS = """vehicle_maker, q1_revenue, q1_orders, q1_change, q2_revenue, q2_orders, q2_change,
  q3_revenue, q3_orders, q3_change, q4_revenue, q4_orders, q4_change"""

MAKER_CONSISTENCY_SQL = f"""
WITH {_MAKER_BASE}
SELECT {_MAKER_COLS},
  (q1_revenue + q2_revenue + q3_revenue + q4_revenue)::DECIMAL(38,2) AS total_revenue,
  (q1_orders + q2_orders + q3_orders + q4_orders)::BIGINT AS total_orders,
  (coalesce(q1_change, 0) + coalesce(q2_change, 0) + coalesce(q3_change, 0) + coalesce(q4_change, 0))
  / nullif(4 - (coalesce(q1_change, 0) = 0)::INT + (coalesce(q2_change, 0) = 0)::INT
         + (coalesce(q3_change, 0) = 0)::INT + (coalesce(q4_change, 0) = 0)::INT, 0) AS avg_revenue_change
FROM p ORDER BY total_revenue DESC NULLS LAST
"""

MAKER_CONSISTENCY_FIXED_SQL = f"""
WITH {_MAKER_BASE}
SELECT {_MAKER_COLS},
  CASE WHEN coalesce(q1_revenue, q2_revenue, q3_revenue, q4_revenue) IS NOT NULL
    THEN (coalesce(q1_revenue, 0) + coalesce(q2_revenue, 0) + coalesce(q3_revenue, 0)
          + coalesce(q4_revenue, 0)) END::DECIMAL(38,2) AS total_revenue,
  CASE WHEN coalesce(q1_orders, q2_orders, q3_orders, q4_orders) IS NOT NULL
    THEN (coalesce(q1_orders, 0) + coalesce(q2_orders, 0) + coalesce(q3_orders, 0)
          + coalesce(q4_orders, 0)) END::BIGINT AS total_orders,
  (SELECT avg(x) FROM (VALUES (q1_change), (q2_change), (q3_change), (q4_change)) v(x)) AS avg_revenue_change
FROM p ORDER BY total_revenue DESC NULLS LAST
"""


# --------------------------------------------------------------------------- approximate


def approx_customers_by_maker(t: SalesTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per maker over every order row (HyperLogLog++).

    Repeats and versions cannot change a distinct count, so the raw feed is
    used directly and no version shuffle is needed; the sketch is merged
    map-side, so even the hottest maker costs one small sketch per task.
    """
    return (t.orders.select("product_id", "customer_id")
             .join(t.vehicles.select("product_id", "vehicle_maker"), "product_id")
             .groupBy("vehicle_maker")
             .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


APPROX_CUSTOMERS_BY_MAKER_SQL = """
SELECT vehicle_maker, count(DISTINCT customer_id)::BIGINT AS approx_customers
FROM car_orders JOIN vehicles USING (product_id) GROUP BY vehicle_maker
"""

QUANTILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_order_price_quantiles(t: SalesTables, probs=QUANTILE_PROBS,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate order-price quantiles per quarter (Greenwald-Khanna summaries).

    With ``accuracy`` a, each returned price's rank is within n / a of the
    exact rank; summaries merge map-side, so a quarter of any size is handled
    without gathering its prices.
    """
    cur = current_orders(t.orders).where(
        F.col("quarter_number").isNotNull() & F.col("vehicle_price").isNotNull())
    q = (cur.groupBy("quarter_number")
            .agg(F.percentile_approx("vehicle_price", list(probs), accuracy).alias("qs")))
    return (q.select("quarter_number",
                     F.posexplode(F.col("qs")).alias("i", "price_q"))
             .select("quarter_number",
                     F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
                     .alias("p"),
                     F.col("price_q").cast("decimal(14,2)").alias("price_q"))
             .orderBy("quarter_number", "p"))


# --------------------------------------------------------------------------- entry points


def _from_dir(report):
    """Wrap a report of SalesTables as a job of (spark, base_dir)."""
    def job(spark, base_dir):
        return report(SalesTables.load(spark, base_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


customers_by_state_job = _from_dir(customers_by_state)
top_state_customer_share_job = _from_dir(top_state_customer_share)
rating_by_quarter_job = _from_dir(rating_by_quarter)
feedback_mix_job = _from_dir(feedback_mix)
feedback_mix_cumulative_job = _from_dir(feedback_mix_cumulative)
top_makers_by_orders_job = _from_dir(top_makers_by_orders)
top_makers_by_customers_job = _from_dir(top_makers_by_customers)
preferred_maker_by_state_job = _from_dir(preferred_maker_by_state)
preferred_maker_rows_job = _from_dir(preferred_maker_rows)
preferred_maker_matrix_job = _from_dir(preferred_maker_matrix)
orders_by_quarter_job = _from_dir(orders_by_quarter)
revenue_qoq_job = _from_dir(revenue_qoq)
revenue_order_trend_job = _from_dir(revenue_order_trend)
discount_by_card_type_job = _from_dir(discount_by_card_type)
ship_time_by_quarter_job = _from_dir(ship_time_by_quarter)
revenue_by_state_job = _from_dir(revenue_by_state)
top_state_revenue_share_job = _from_dir(top_state_revenue_share)
order_features_job = _from_dir(order_features)
order_features_fixed_job = _from_dir(order_features_fixed)
order_feature_correlation_job = _from_dir(order_feature_correlation)
order_feature_correlation_fixed_job = _from_dir(order_feature_correlation_fixed)
quarterly_overview_job = _from_dir(quarterly_overview)
quarterly_overview_fixed_job = _from_dir(quarterly_overview_fixed)
business_totals_job = _from_dir(business_totals)
business_totals_fixed_job = _from_dir(business_totals_fixed)
maker_consistency_job = _from_dir(maker_consistency)
maker_consistency_fixed_job = _from_dir(maker_consistency_fixed)
approx_customers_by_maker_job = _from_dir(approx_customers_by_maker)
approx_order_price_quantiles_job = _from_dir(approx_order_price_quantiles)


def _correlation_sql(extract_sql: str) -> str:
    """DuckDB statement: label-code an extract's text columns and correlate all pairs."""
    codes = ",\n  ".join(
        f"CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 "
        f"END AS {c}" for c in TEXT_FEATURES)
    numeric = ", ".join(NUMERIC_FEATURES)
    cols = CORRELATED_COLUMNS
    corr = ",\n  ".join(f"corr({b}::DOUBLE, {a}::DOUBLE) AS \"{a}|{b}\"" for a in cols for b in cols)
    return f"""
WITH e AS ({extract_sql}),
coded AS (SELECT {numeric},
  {codes} FROM e),
wide AS (SELECT
  {corr} FROM coded),
long AS (UNPIVOT wide ON COLUMNS(*) INTO NAME pair VALUE corr)
SELECT split_part(pair, '|', 1) AS col_a, split_part(pair, '|', 2) AS col_b,
  CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr FROM long
"""


ORDER_FEATURE_CORRELATION_SQL = _correlation_sql(ORDER_FEATURES_SQL)
ORDER_FEATURE_CORRELATION_FIXED_SQL = _correlation_sql(ORDER_FEATURES_FIXED_SQL)


# --------------------------------------------------------------------------- report run

REPORTS = {f.__name__: f for f in (
    customers_by_state, top_state_customer_share, rating_by_quarter, feedback_mix,
    feedback_mix_cumulative, top_makers_by_orders, top_makers_by_customers,
    preferred_maker_by_state, preferred_maker_rows, preferred_maker_matrix, orders_by_quarter,
    revenue_qoq, revenue_order_trend, discount_by_card_type, ship_time_by_quarter,
    revenue_by_state, top_state_revenue_share, order_features, order_features_fixed,
    order_feature_correlation, order_feature_correlation_fixed, quarterly_overview,
    quarterly_overview_fixed, business_totals, business_totals_fixed, maker_consistency,
    maker_consistency_fixed, approx_customers_by_maker, approx_order_price_quantiles)}


def write_reports(t: SalesTables, out_dir: str, reports=None) -> DataFrame:
    """Write each sales report to ``out_dir/<report>`` as Parquet; return what was written.

    The version-picking shuffle over the raw feed runs once: current orders
    are written to ``out_dir/_current_orders`` and every report reads them
    (picking current versions again is a no-op on one row per order, and the
    distinct counts are unchanged by repeats). A rerun overwrites each folder,
    so a failed run can simply be started again. Returns one row per report:
    its name, folder and row count (read from the written files).
    """
    spark = t.orders.sparkSession
    names = list(reports or REPORTS)
    current_orders(t.orders).write.mode("overwrite").parquet(f"{out_dir}/_current_orders")
    cur = SalesTables(spark.read.parquet(f"{out_dir}/_current_orders"), t.buyers, t.vehicles)
    written = []
    for name in names:
        path = f"{out_dir}/{name}"
        REPORTS[name](cur).write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, path string, rows long")


def sales_reports_run_job(spark, base_dir):
    return write_reports(SalesTables.load(spark, base_dir), scratch_path(spark, "sales_reports"))
