"""Declared shape of the shop tables.

Each source table has one integer primary key, an ``updated_at`` version column and a
declared schema with required columns, length limits, value bounds, allowed values,
alternate keys, references and insert defaults. Operators read these specs instead of
hard-coding table names, so the same code serves every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BATCH_COLUMN = "extracted_at"
VERSION_COLUMN = "updated_at"


@dataclass(frozen=True)
class Reference:
    """A declared foreign key ``child.column -> parent.<primary key>``."""

    child: str
    column: str
    parent: str
    on_delete: str = "restrict"  # restrict, cascade or set_null


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    alternate_keys: tuple[str, ...] = ()
    # bounds: column -> (low, high, low_inclusive); None means unbounded
    bounds: dict[str, tuple[float | None, float | None, bool]] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    version: str | None = VERSION_COLUMN
    landed: bool = True  # extracted into bronze with an extracted_at column

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def bronze_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        fields.append(T.StructField(BATCH_COLUMN, T.TimestampType(), True))
        return T.StructType(fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BooleanType()
SH = T.ShortType()


def D(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


# Allowed values of the enumerated status and method columns.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "PAYPAL", "BANK_TRANSFER", "GIFT_CARD")
PAYMENT_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REFUNDED")
SHIPPING_STATUSES = ("PREPARING", "IN_TRANSIT", "OUT_FOR_DELIVERY", "DELIVERED", "FAILED")

NOW = "current_timestamp"  # marker default: the run time of the insert

NON_NEGATIVE = (0, None, True)

TABLES: dict[str, TableSpec] = {
    "categories": TableSpec(
        "categories",
        _schema(("category_id", L), ("name", S), ("description", S), ("parent_id", L),
                ("created_at", TS), ("updated_at", TS)),
        key="category_id",
        required=("category_id", "name", "created_at", "updated_at"),
        limits={"name": 100},
        alternate_keys=("name",),
        defaults={"created_at": NOW, "updated_at": NOW},
        landed=False,
    ),
    "suppliers": TableSpec(
        "suppliers",
        _schema(("supplier_id", L), ("company_name", S), ("contact_name", S), ("email", S),
                ("phone", S), ("created_at", TS), ("updated_at", TS)),
        key="supplier_id",
        required=("supplier_id", "company_name", "created_at", "updated_at"),
        limits={"company_name": 150, "contact_name": 100, "email": 150, "phone": 30},
        alternate_keys=("email",),
        defaults={"created_at": NOW, "updated_at": NOW},
        landed=False,
    ),
    "customers": TableSpec(
        "customers",
        _schema(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                ("phone", S), ("city", S), ("state", S), ("country", S), ("postal_code", S),
                ("created_at", TS), ("updated_at", TS), ("deleted_at", TS)),
        key="customer_id",
        required=("customer_id", "first_name", "last_name", "email", "created_at", "updated_at"),
        limits={"first_name": 100, "last_name": 100, "email": 150, "phone": 30, "city": 100,
                "state": 100, "country": 100, "postal_code": 20},
        alternate_keys=("email",),
        defaults={"created_at": NOW, "updated_at": NOW},
    ),
    "products": TableSpec(
        "products",
        _schema(("product_id", L), ("sku", S), ("name", S), ("description", S),
                ("category_id", L), ("supplier_id", L), ("price", D(10)), ("cost_price", D(10)),
                ("is_active", B), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS)),
        key="product_id",
        required=("product_id", "sku", "name", "category_id", "price", "is_active",
                  "created_at", "updated_at"),
        limits={"sku": 50, "name": 255},
        alternate_keys=("sku",),
        bounds={"price": NON_NEGATIVE, "cost_price": NON_NEGATIVE},
        defaults={"is_active": True, "created_at": NOW, "updated_at": NOW},
    ),
    "orders": TableSpec(
        "orders",
        _schema(("order_id", L), ("customer_id", L), ("order_status", S), ("total_amount", D(12)),
                ("discount_amount", D(10)), ("tax_amount", D(10)), ("shipping_address", S),
                ("created_at", TS), ("updated_at", TS)),
        key="order_id",
        required=("order_id", "customer_id", "order_status", "total_amount", "discount_amount",
                  "tax_amount", "shipping_address", "created_at", "updated_at"),
        limits={"order_status": 30},
        bounds={"total_amount": NON_NEGATIVE, "discount_amount": NON_NEGATIVE,
                "tax_amount": NON_NEGATIVE},
        allowed={"order_status": ORDER_STATUSES},
        defaults={"order_status": "PENDING", "discount_amount": "0.00", "tax_amount": "0.00",
                  "created_at": NOW, "updated_at": NOW},
    ),
    "order_items": TableSpec(
        "order_items",
        _schema(("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
                ("unit_price", D(10)), ("total_price", D(10)), ("created_at", TS),
                ("updated_at", TS)),
        key="order_item_id",
        required=("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                  "total_price", "created_at", "updated_at"),
        bounds={"quantity": (0, None, False), "unit_price": NON_NEGATIVE,
                "total_price": NON_NEGATIVE},
        defaults={"created_at": NOW, "updated_at": NOW},
    ),
    "payments": TableSpec(
        "payments",
        _schema(("payment_id", L), ("order_id", L), ("payment_method", S), ("payment_status", S),
                ("transaction_reference", S), ("amount", D(12)), ("payment_date", TS),
                ("updated_at", TS)),
        key="payment_id",
        required=("payment_id", "order_id", "payment_method", "payment_status", "amount",
                  "payment_date", "updated_at"),
        limits={"payment_method": 50, "payment_status": 30, "transaction_reference": 100},
        alternate_keys=("transaction_reference",),
        bounds={"amount": NON_NEGATIVE},
        allowed={"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
        defaults={"payment_date": NOW, "updated_at": NOW},
    ),
    "shipping": TableSpec(
        "shipping",
        _schema(("shipping_id", L), ("order_id", L), ("carrier", S), ("tracking_number", S),
                ("shipping_status", S), ("estimated_delivery", TS), ("shipped_at", TS),
                ("delivered_at", TS), ("updated_at", TS)),
        key="shipping_id",
        required=("shipping_id", "order_id", "carrier", "shipping_status", "updated_at"),
        limits={"carrier": 50, "tracking_number": 100, "shipping_status": 30},
        alternate_keys=("order_id", "tracking_number"),
        allowed={"shipping_status": SHIPPING_STATUSES},
        defaults={"updated_at": NOW},
    ),
    "reviews": TableSpec(
        "reviews",
        _schema(("review_id", L), ("product_id", L), ("customer_id", L), ("rating", SH),
                ("review_text", S), ("created_at", TS), ("updated_at", TS)),
        key="review_id",
        required=("review_id", "product_id", "customer_id", "rating", "created_at", "updated_at"),
        bounds={"rating": (1, 5, True)},
        defaults={"created_at": NOW, "updated_at": NOW},
    ),
    "inventory": TableSpec(
        "inventory",
        _schema(("inventory_id", L), ("product_id", L), ("quantity", I),
                ("reserved_quantity", I), ("reorder_level", I), ("updated_at", TS)),
        key="inventory_id",
        required=("inventory_id", "product_id", "quantity", "reserved_quantity", "updated_at"),
        alternate_keys=("product_id",),
        bounds={"quantity": NON_NEGATIVE, "reserved_quantity": NON_NEGATIVE},
        defaults={"quantity": 0, "reserved_quantity": 0, "reorder_level": 10, "updated_at": NOW},
    ),
    "etl_watermarks": TableSpec(
        "etl_watermarks",
        _schema(("table_name", S), ("watermark_value", TS), ("last_run", TS)),
        key="table_name",
        required=("table_name", "watermark_value", "last_run"),
        limits={"table_name": 100},
        defaults={"watermark_value": "1970-01-01 00:00:00", "last_run": NOW},
        version=None,
        landed=False,
    ),
}

# The eight tables that the daily extract lands in bronze, in extract order.
LANDED_TABLES = ("customers", "products", "orders", "order_items", "payments", "shipping",
                 "inventory", "reviews")

# The four tables the daily silver refresh rebuilds.
SILVER_CORE_TABLES = ("customers", "products", "orders", "order_items")

REFERENCES: tuple[Reference, ...] = (
    Reference("categories", "parent_id", "categories", "set_null"),
    Reference("products", "category_id", "categories"),
    Reference("products", "supplier_id", "suppliers"),
    Reference("inventory", "product_id", "products", "cascade"),
    Reference("order_items", "product_id", "products"),
    Reference("reviews", "product_id", "products"),
    Reference("orders", "customer_id", "customers"),
    Reference("reviews", "customer_id", "customers"),
    Reference("order_items", "order_id", "orders", "cascade"),
    Reference("payments", "order_id", "orders"),
    Reference("shipping", "order_id", "orders"),
)


def spec(name: str) -> TableSpec:
    return TABLES[name]
