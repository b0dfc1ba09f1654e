"""Declared schemas of the dealer's raw tables and a loader for them.

Every table is read with its declared schema rather than an inferred one, so a
file with a drifted column fails at read time instead of deep inside a report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_MONEY, _RATE = T.DecimalType(14, 2), T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vehicles": _schema(
        ("product_id", _L), ("vehicle_maker", _S), ("vehicle_model", _S),
        ("vehicle_color", _S), ("vehicle_model_year", _I), ("vehicle_price", _MONEY)),
    "buyers": _schema(
        ("customer_id", _L), ("customer_name", _S), ("gender", _S), ("job_title", _S),
        ("city", _S), ("state", _S), ("credit_card_type", _S)),
    "car_orders": _schema(
        ("order_id", _S), ("customer_id", _L), ("product_id", _L), ("quantity", _I),
        ("vehicle_price", _MONEY), ("discount", _RATE), ("order_date", T.DateType()),
        ("ship_date", T.DateType()), ("ship_mode", _S), ("shipping", _S),
        ("customer_feedback", _S), ("quarter_number", _I), ("loaded_at", T.TimestampType())),
    "car_names": _schema(("pos", _L), ("car_name", _S)),
    "car_specs": _schema(
        ("pos", _L), ("mpg", _D), ("cyl", _I), ("disp", _D), ("hp", _S), ("wt", _D),
        ("acc", _D), ("yr", _I), ("origin", _I)),
    "vehicle_shapes": _schema(
        ("row_id", _L), *[(f"f{i:02d}", _D) for i in range(1, 19)], ("class", _S)),
    "signals": _schema(
        ("row_id", _L), *[(f"s{i:02d}", _D) for i in range(1, 12)], ("signal_strength", _I)),
    "digit_images": _schema(
        ("image_id", _L), ("split", _S),
        ("pixels", T.ArrayType(T.ArrayType(T.FloatType()))), ("label", _I)),
    "tickets": _schema(
        ("support_tick_id", _S), ("support_ticket_text", _S), ("created_at", T.TimestampType())),
    "ticket_completions": _schema(
        ("support_tick_id", _S), ("stage", _S), ("completion", _S), ("error", _S),
        ("generated_at", T.TimestampType())),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class SalesTables:
    """The sales star schema: the order fact and its two dimensions."""

    orders: DataFrame
    buyers: DataFrame
    vehicles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "SalesTables":
        return cls(load_table(spark, base_dir, "car_orders"),
                   load_table(spark, base_dir, "buyers"),
                   load_table(spark, base_dir, "vehicles"))
