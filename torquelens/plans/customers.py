"""Customer reports: who buys again, when, for how much and from which maker.

One fleet customer may hold a large share of all orders. Orders are therefore
summed by customer and vehicle, quarter or day before anything looks at a
customer as a whole, so no task receives all orders of one customer.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torquelens.functions.scoring import FEEDBACK_LABELS, feedback_rating
from torquelens.plans.sales import _CUR, MONEY_SUM, _revenue, current_orders
from torquelens.sources.tables import SalesTables, load_table

_RATING_SQL = f"list_position({list(FEEDBACK_LABELS)}, customer_feedback)"
_REVENUE_SQL = "coalesce(sum(quantity * vehicle_price), 0)::DECIMAL(38,2)"


def _rated_orders(orders: DataFrame) -> DataFrame:
    """Current orders with their ``revenue`` and ``rating``; both null where unknown."""
    return current_orders(orders).withColumns({"revenue": _revenue(), "rating": feedback_rating("customer_feedback")})


def _money(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY_SUM)


def customer_order_profile(t: SalesTables) -> DataFrame:
    """One row per customer: orders, revenue, first and last order, mean rating and favourite maker.

    Customers without orders have 0 orders and revenue, and nulls elsewhere. Of
    makers bought equally often, the first by name is the favourite.
    """
    def totals(orders: F.Column) -> list[F.Column]:
        return [orders.alias("orders"), F.sum("revenue").alias("revenue"), F.min("first").alias("first"),
                F.max("last").alias("last"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated")]

    by_vehicle = (_rated_orders(t.orders).withColumns({"first": F.col("order_date"), "last": F.col("order_date"),
                                                       "stars": F.col("rating"), "rated": F.col("rating").isNotNull().cast("long")})
                  .groupBy("customer_id", "product_id").agg(*totals(F.count(F.lit(1)))))
    by_maker = (by_vehicle.join(t.vehicles.select("product_id", "vehicle_maker"), "product_id", "left")
                .groupBy("customer_id", "vehicle_maker").agg(*totals(F.sum("orders"))))
    favourite = F.min(F.when(F.col("vehicle_maker").isNotNull(), F.struct(-F.col("orders"), "vehicle_maker")))
    profile = by_maker.groupBy("customer_id").agg(*totals(F.sum("orders")), favourite["vehicle_maker"].alias("top_maker"))
    return t.buyers.select("customer_id", "state").join(profile, "customer_id", "left").select(
        "customer_id", "state", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        _money(F.col("revenue")).alias("revenue"), F.col("first").alias("first_order_date"),
        F.col("last").alias("last_order_date"),
        F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"), "top_maker")


def customer_order_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_profile(SalesTables.load(spark, base_dir))


CUSTOMER_ORDER_PROFILE_SQL = f"""
WITH {_CUR},
m AS (SELECT customer_id, vehicle_maker FROM cur JOIN vehicles USING (product_id)
      GROUP BY customer_id, vehicle_maker
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, vehicle_maker) = 1),
o AS (SELECT customer_id, count(*) AS orders, {_REVENUE_SQL} AS revenue, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, avg({_RATING_SQL}) AS avg_rating FROM cur GROUP BY customer_id)
SELECT customer_id, state, coalesce(orders, 0) AS orders, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue, first_order_date,
  last_order_date, avg_rating, vehicle_maker AS top_maker
FROM buyers LEFT JOIN o USING (customer_id) LEFT JOIN m USING (customer_id)
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per quarter of first order, how many customers order in each later quarter, and what they spend.

    Every quarter up to that of the latest order has a row, also without orders.
    """
    quarter = F.trunc("order_date", "quarter")
    active = (_rated_orders(orders).groupBy("customer_id", quarter.alias("quarter"))
              .agg(F.sum("revenue").alias("revenue"))
              .withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_id"))))
    since = F.round(F.months_between("quarter", "cohort") / 3).cast("int")
    cells = active.groupBy("cohort", "quarter").agg(F.count(F.lit(1)).alias("active_customers"),
                                                    F.sum("revenue").alias("revenue"))
    cohorts = cells.where("quarter = cohort").select("cohort", F.col("active_customers").alias("cohort_size"))
    last = cells.agg(F.max("quarter").alias("last"))
    grid = cohorts.crossJoin(F.broadcast(last)).select(      # one row per cohort, beside the one latest quarter
        "cohort", "cohort_size", F.explode(F.expr("sequence(cohort, last, interval 3 months)")).alias("quarter"))
    so_far = Window.partitionBy("cohort").orderBy("quarter")
    customers = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(cells, ["cohort", "quarter"], "left").select(
        "cohort", since.alias("quarters_since"), "cohort_size", customers.alias("active_customers"),
        (100 * customers / F.col("cohort_size")).alias("retention_pct"), _money(F.col("revenue")).alias("revenue"),
        _money(F.sum("revenue").over(so_far)).alias("cumulative_revenue"))


def customer_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention(load_table(spark, base_dir, "car_orders"))


CUSTOMER_RETENTION_SQL = f"""
WITH {_CUR},
c AS (SELECT *, date_trunc('quarter', order_date)::DATE AS q,
        date_trunc('quarter', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort FROM cur),
s AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT *, unnest(range(0, date_diff('quarter', cohort, (SELECT max(q) FROM c)) + 1))::INTEGER AS quarters_since FROM s),
a AS (SELECT g.cohort, quarters_since, cohort_size, count(DISTINCT customer_id) AS active_customers, {_REVENUE_SQL} AS revenue
      FROM g LEFT JOIN c ON c.cohort = g.cohort AND date_diff('quarter', c.cohort, c.q) = quarters_since GROUP BY ALL)
SELECT cohort, quarters_since, cohort_size, active_customers, 100.0 * active_customers / cohort_size AS retention_pct, revenue,
  (sum(revenue) OVER (PARTITION BY cohort ORDER BY quarters_since))::DECIMAL(38,2) AS cumulative_revenue FROM a
"""


def maker_switching(t: SalesTables) -> DataFrame:
    """Which maker customers buy next after each maker, how soon, and how they rated the earlier order.

    Orders follow each other by date, then order_id. Neighbours within a day are
    paired first; then the last order of a day meets the first of the customer's next day.
    """
    orders = (_rated_orders(t.orders).select("customer_id", "product_id", "order_date", "order_id", "rating")
              .join(t.vehicles.select("product_id", "vehicle_maker"), "product_id"))
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    same_day = orders.select("vehicle_maker", F.lead("vehicle_maker").over(in_day).alias("next_maker"),
                             F.lit(0).alias("days"), "rating")
    order = F.struct("order_id", "vehicle_maker", "rating")
    days = orders.groupBy("customer_id", "order_date").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    next_day = days.select(F.col("last.vehicle_maker"), F.lead("first.vehicle_maker").over(by_day).alias("next_maker"),
                           F.datediff(F.lead("order_date").over(by_day), "order_date").alias("days"), F.col("last.rating"))
    pairs = (same_day.unionByName(next_day).where("next_maker IS NOT NULL").groupBy("vehicle_maker", "next_maker")
             .agg(F.count(F.lit(1)).alias("pairs"), F.avg("days").alias("avg_days"), F.avg("rating").alias("avg_rating")))
    share = 100 * F.col("pairs") / F.sum("pairs").over(Window.partitionBy("vehicle_maker"))
    return pairs.select("vehicle_maker", "next_maker", "pairs", share.alias("share_pct"), "avg_days", "avg_rating")


def maker_switching_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return maker_switching(SalesTables.load(spark, base_dir))


MAKER_SWITCHING_SQL = f"""
WITH {_CUR},
p AS (SELECT vehicle_maker, lead(vehicle_maker) OVER w AS next_maker, lead(order_date) OVER w - order_date AS days,
        {_RATING_SQL} AS rating
      FROM (SELECT cur.*, vehicle_maker FROM cur JOIN vehicles USING (product_id))
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
SELECT vehicle_maker, next_maker, count(*) AS pairs,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY vehicle_maker) AS share_pct, avg(days) AS avg_days, avg(rating) AS avg_rating
FROM p WHERE next_maker IS NOT NULL GROUP BY vehicle_maker, next_maker
"""

CUBE_DIMENSIONS = ("order_year", "quarter_number", "state", "vehicle_maker")
CUBE_TASK_ORDERS = 30_000     # orders whose customers one task counts, each on all 16 levels


def _cube_levels() -> F.Column:
    """A row's 16 levels: their names, and the dimensions they are about."""
    subsets = [s for n in range(len(CUBE_DIMENSIONS) + 1) for s in combinations(CUBE_DIMENSIONS, n)]
    return F.array(*[F.struct(F.lit(",".join(s) or "total").alias("level"),
                              *[F.when(F.lit(c in s), F.col(c)).alias(c) for c in CUBE_DIMENSIONS]) for s in subsets])


def sales_cube(t: SalesTables) -> DataFrame:
    """Orders, revenue, customers and mean rating for every combination of year, quarter, state and maker, with all subtotals.

    ``level`` names the dimensions that a row is about; the others are null there.
    Customers are dealt to tasks whose number grows with the orders. A task sums
    each of its customers on every level, so counting customers is adding up rows.
    """
    def totals(orders: F.Column, rated: F.Column) -> list[F.Column]:
        return [orders.alias("orders"), F.sum("revenue").alias("revenue"), F.sum("stars").alias("stars"), rated.alias("rated")]

    added = totals(F.sum("orders"), F.sum("rated"))
    by_vehicle = (_rated_orders(t.orders).withColumnRenamed("rating", "stars")
                  .groupBy("customer_id", "product_id", F.year("order_date").alias("order_year"), "quarter_number")
                  .agg(*totals(F.count(F.lit(1)), F.count("stars"))))
    by_maker = (by_vehicle.join(t.vehicles.select("product_id", "vehicle_maker"), "product_id")
                .groupBy("customer_id", "order_year", "quarter_number", "vehicle_maker").agg(*added))
    dealt = (by_maker.join(t.buyers.select("customer_id", "state"), "customer_id")
             .repartition(1 + t.orders.count() // CUBE_TASK_ORDERS, "customer_id"))
    by_customer = (dealt.select("customer_id", "orders", "revenue", "stars", "rated", F.inline(_cube_levels()))
                   .groupBy("customer_id", "level", *CUBE_DIMENSIONS).agg(*added))
    cube = by_customer.groupBy("level", *CUBE_DIMENSIONS).agg(*added, F.count(F.lit(1)).alias("customers"))
    return cube.select("level", *CUBE_DIMENSIONS, "orders", _money(F.col("revenue")).alias("revenue"), "customers",
                       F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"))


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cube(SalesTables.load(spark, base_dir))


SALES_CUBE_SQL = f"""
WITH {_CUR},
j AS (SELECT cur.*, year(order_date)::INTEGER AS order_year, state, vehicle_maker
      FROM cur JOIN buyers USING (customer_id) JOIN vehicles USING (product_id))
SELECT coalesce(nullif(concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_DIMENSIONS)}), ''),
    'total') AS level, {", ".join(CUBE_DIMENSIONS)}, count(*) AS orders, {_REVENUE_SQL} AS revenue,
  count(DISTINCT customer_id) AS customers, avg({_RATING_SQL}) AS avg_rating
FROM j GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)})
"""
