"""Schemas and constraints for all stored tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 4)
SCORE = DecimalType(10, 4)


@dataclass(frozen=True)
class Table:
    """A table's columns and constraints.

    Attributes:
        columns: the data type of each column, in stored order.
        unique: unique keys; the first is the primary key.
        grain: the natural key, which is unique unless a loader sends duplicates.
        optional: nullable columns.
        product: the column with the marketplace product ID.
        loaded_at: the load timestamp column.
    """

    columns: dict[str, DataType]
    unique: tuple[tuple[str, ...], ...] = ()
    grain: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    product: str | None = None
    loaded_at: str | None = None

    @property
    def schema(self) -> StructType:
        """The Spark schema. Every field is nullable because file sources do not enforce constraints."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        """The columns that should never be null."""
        return [name for name in self.columns if name not in self.optional]


# Recommendation metrics and their storage precision.
RESULT_METRICS = {
    "current_pressure": SCORE,
    "optimal_pressure": SCORE,
    "expected_position": DecimalType(12, 4),
    "expected_impressions": AMOUNT,
    "expected_cr1": DecimalType(12, 9),
    "expected_cr2": DecimalType(12, 9),
    "expected_orders": AMOUNT,
    "expected_profit": AMOUNT,
}
RESULT_KEY = ("stats_date", "sku")

# Daily measures that callers can upload as strings.
UPLOAD_MEASURES = (
    "cr1",
    "cr2",
    "advertising_budget_today",
    "advertising_pressure_today",
    "search_and_catalog_impressions",
    "search_and_catalog_position",
    "added_to_cart_total",
    "product_price",
    "unit_cost_price",
    "unit_margin",
    "redemption_prct",
)

TABLES = {
    "sales_funnel": Table(
        {
            "id": BIGINT,
            "date_load": TIMESTAMP_NTZ,
            "customer_key": STRING,
            "company_name": STRING,
            "name": STRING,
            "sku": BIGINT,
            "date_period": DATE,
            "revenue": AMOUNT,
            "ordered_units": BIGINT,
            "position_category": SCORE,
            "hits_view": BIGINT,
            "hits_view_pdp": BIGINT,
            "hits_view_search": BIGINT,
            "hits_tocart": BIGINT,
            "hits_tocart_pdp": BIGINT,
            "session_view": BIGINT,
            "session_view_pdp": BIGINT,
            "session_view_search": BIGINT,
            "conv_tocart": SCORE,
            "conv_tocart_pdp": SCORE,
            "conv_tocart_search": SCORE,
        },
        unique=(("id",),),
        grain=("customer_key", "sku", "date_period"),
        product="sku",
        loaded_at="date_load",
    ),
    "ad_stats": Table(
        {
            "models_sku": BIGINT,
            "date_period": DATE,
            "expences": AMOUNT,
            "revenue": AMOUNT,
            "date_load": TIMESTAMP_NTZ,
            "customer_key": STRING,
        },
        grain=("customer_key", "models_sku", "date_period"),
        product="models_sku",
        loaded_at="date_load",
    ),
    "price_history": Table(
        {
            "product_id": BIGINT,
            "offer_id": STRING,
            "price": AMOUNT,
            "created_at": TIMESTAMP_NTZ,
            "customer_key": STRING,
        },
        grain=("customer_key", "product_id", "created_at"),
        product="product_id",
        loaded_at="created_at",
    ),
    # In this table, ``sku`` is the seller's offer ID, not the marketplace product ID.
    "unit_costs": Table(
        {
            "marketplace_product_id": BIGINT,
            "sku": STRING,
            "self_cost": AMOUNT,
            "date_load": TIMESTAMP_NTZ,
            "customer_key": STRING,
        },
        grain=("customer_key", "sku", "date_load"),
        product="marketplace_product_id",
        loaded_at="date_load",
    ),
    "products": Table(
        {"sku": BIGINT, "offer_id": STRING, "type_id": BIGINT, "customer_key": STRING},
        unique=(("sku",),),
        product="sku",
    ),
    "categories": Table(
        {
            "type_id": BIGINT,
            "category_1_name": STRING,
            "category_2_name": STRING,
            "type_name": STRING,
        },
        unique=(("type_id",),),
    ),
    "sellers": Table(
        {"customer_key": STRING, "project_index": STRING}, unique=(("customer_key",),)
    ),
    "recommendations": Table(
        {
            "id": BIGINT,
            "stats_date": DATE,
            "sku": BIGINT,
            "offer_id": STRING,
            **RESULT_METRICS,
            "created_at": TIMESTAMP,
        },
        unique=(("id",), RESULT_KEY),
        optional=("offer_id",),
        product="sku",
    ),
    "metric_uploads": Table(
        {
            "line_id": BIGINT,
            "sku": BIGINT,
            "stats_date": STRING,
            **dict.fromkeys(UPLOAD_MEASURES, STRING),
        },
        unique=(("line_id",),),
        optional=("sku", "stats_date", *UPLOAD_MEASURES),
        product="sku",
    ),
    "result_uploads": Table(
        {
            "line_id": BIGINT,
            "run_id": STRING,
            "sent_at": TIMESTAMP,
            "stats_date": STRING,
            "sku": BIGINT,
            "offer_id": STRING,
            **dict.fromkeys(RESULT_METRICS, STRING),
        },
        unique=(("line_id",),),
        optional=("stats_date", "sku", "offer_id", *RESULT_METRICS),
        product="sku",
    ),
}

SOURCE_TABLES = (
    "sales_funnel",
    "ad_stats",
    "price_history",
    "unit_costs",
    "products",
    "categories",
    "sellers",
)
WAREHOUSE_TABLES = (*SOURCE_TABLES, "recommendations")
