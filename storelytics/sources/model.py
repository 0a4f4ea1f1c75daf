"""The store's data model as data: schemas, value sets, keys and rules.

Loaders, audits and exports all read these definitions, so a rule is stated
once. Times are ``timestamp_ntz`` (UTC wall clock) and money is
``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

EVENT_DATA_DDL = ("struct<product_id:bigint,category:string,time_spent_seconds:int,"
                  "page_url:string,search_term:string,results_count:int,element:string>")
VARIANT_DDL = "array<struct<sku:string,color:string,size:string>>"

# Declared column types per table, in column order.
SCHEMAS: dict[str, str] = {
    "categories": "category_id bigint, category_name string, parent_category_id bigint, "
                  "description string",
    "users": "user_id bigint, username string, email string, password_hash string, "
             "first_name string, last_name string, phone string, created_at timestamp_ntz, "
             "updated_at timestamp_ntz",
    "addresses": "address_id bigint, user_id bigint, address_type string, street string, "
                 "city string, state string, zip_code string, country string, is_default boolean",
    "products": "product_id bigint, category_id bigint, product_name string, description string, "
                "base_price decimal(10,2), stock_quantity int, created_at timestamp_ntz, "
                "updated_at timestamp_ntz",
    "sessions": "session_id string, user_id bigint, device_type string, status string, "
                "restored_from_session_id string, created_at timestamp_ntz, "
                "last_active_at timestamp_ntz, expires_at timestamp_ntz, ended_at timestamp_ntz",
    "carts": "cart_id bigint, user_id bigint, session_id string, device_type string, "
             "created_at timestamp_ntz, updated_at timestamp_ntz, is_active boolean, "
             "converted_to_order boolean, converted_at timestamp_ntz",
    "cart_items": "cart_item_id bigint, cart_id bigint, product_id bigint, quantity int, "
                  "added_at timestamp_ntz",
    "store_orders": "order_id bigint, user_id bigint, order_date timestamp_ntz, status string, "
                    "total_amount decimal(10,2), tax_amount decimal(10,2), "
                    "shipping_fee decimal(10,2), shipping_option string, "
                    "shipping_address_id bigint, expected_shipping_date date, "
                    "expected_delivery_date date",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, "
                   "product_name string, unit_price decimal(10,2), quantity int, "
                   "subtotal decimal(10,2)",
    "payments": "payment_id bigint, order_id bigint, payment_method string, "
                "payment_status string, amount decimal(10,2), transaction_date timestamp_ntz, "
                "card_last_four string, billing_address_id bigint",
    "return_lines": "return_item_id bigint, return_id bigint, order_id bigint, user_id bigint, "
                    "return_date timestamp_ntz, return_status string, reason string, "
                    "order_item_id bigint, product_id bigint, quantity int, "
                    "refund_amount decimal(10,2), restocking_fee decimal(10,2), "
                    "refund_status string",
    "product_catalog": f"product_id bigint, category string, attributes string, "
                       f"variants {VARIANT_DDL}, tags array<string>",
    "user_events": f"event_id bigint, user_id bigint, event_type string, ts timestamp_ntz, "
                   f"received_at timestamp_ntz, session_id string, device_type string, "
                   f"data {EVENT_DATA_DDL}",
}

RELATIONAL_TABLES = ("categories", "users", "products", "sessions", "carts", "cart_items",
                     "store_orders", "order_items", "payments", "return_lines")
ALL_TABLES = RELATIONAL_TABLES[:3] + ("product_catalog",) + RELATIONAL_TABLES[3:] + ("user_events",)

# The first column of every table is its key.
PRIMARY_KEYS = {name: SCHEMAS[name].split(" ", 1)[0] for name in SCHEMAS}

# Value sets declared by the store schema's CHECK rules.
DEVICE_TYPES = ("tablet", "laptop", "mobile", "desktop")
SESSION_STATUSES = ("active", "expired", "revoked")
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
SHIPPING_OPTIONS = ("standard", "mid_tier", "expedited", "overnight")
PAYMENT_METHODS = ("credit_card", "debit_card", "bank_account", "paypal")
PAYMENT_STATUSES = ("pending", "approved", "declined", "refunded")
RETURN_STATUSES = ("initiated", "label_printed", "shipped_back", "received", "refunded",
                   "exchanged")
REFUND_STATUSES = ("pending", "processed", "completed")
EVENT_TYPES = ("page_view", "search", "click", "add_to_cart", "remove_from_cart")

# (table, column) -> allowed values.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("sessions", "device_type"): DEVICE_TYPES,
    ("sessions", "status"): SESSION_STATUSES,
    ("carts", "device_type"): DEVICE_TYPES,
    ("store_orders", "status"): ORDER_STATUSES,
    ("store_orders", "shipping_option"): SHIPPING_OPTIONS,
    ("payments", "payment_method"): PAYMENT_METHODS,
    ("payments", "payment_status"): PAYMENT_STATUSES,
    ("return_lines", "return_status"): RETURN_STATUSES,
    ("return_lines", "refund_status"): REFUND_STATUSES,
}

# Tables whose quantity must be above zero.
POSITIVE_QUANTITY_TABLES = ("cart_items", "order_items", "return_lines")

# Columns the store schema declares NOT NULL (besides keys), used when loading.
LOAD_NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("category_name",),
    "users": ("username", "email", "password_hash"),
    "products": ("product_name", "base_price", "stock_quantity"),
    "sessions": ("user_id", "status", "expires_at"),
    "cart_items": ("cart_id", "product_id", "quantity"),
    "order_items": ("order_id", "quantity"),
    "payments": ("amount",),
}

# NOT NULL columns audited row by row.
AUDIT_NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": ("username", "email"),
    "sessions": ("user_id", "status", "expires_at"),
    "order_items": ("quantity",),
    "payments": ("amount",),
}

# (table, column) -> maximum length in characters; card digits must be exactly 4.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("users", "username"): 50,
    ("users", "email"): 100,
    ("users", "phone"): 20,
}
EXACT_LENGTHS: dict[tuple[str, str], int] = {("payments", "card_last_four"): 4}

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("carts", "user_id", "users", "user_id"),
    ("store_orders", "user_id", "users", "user_id"),
    ("return_lines", "user_id", "users", "user_id"),
    ("sessions", "restored_from_session_id", "sessions", "session_id"),
    ("carts", "session_id", "sessions", "session_id"),
    ("cart_items", "cart_id", "carts", "cart_id"),
    ("cart_items", "product_id", "products", "product_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("return_lines", "product_id", "products", "product_id"),
    ("product_catalog", "product_id", "products", "product_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("payments", "order_id", "store_orders", "order_id"),
    ("return_lines", "order_id", "store_orders", "order_id"),
    ("return_lines", "order_item_id", "order_items", "order_item_id"),
)

# Keys to and from addresses, which the audits leave out.
ADDRESS_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("addresses", "user_id", "users", "user_id"),
    ("store_orders", "shipping_address_id", "addresses", "address_id"),
    ("payments", "billing_address_id", "addresses", "address_id"),
)

# (table, column) of the keys whose rows are deleted with the row they refer to,
# and of those that are set to NULL then. All other keys forbid the delete.
CASCADES = {("addresses", "user_id"), ("sessions", "user_id"), ("cart_items", "cart_id"),
            ("order_items", "order_id")}
UNLINKS = {("sessions", "restored_from_session_id")}

# Shipping fee per option, in the store's currency.
SHIPPING_FEES = {"standard": "5.99", "mid_tier": "9.99", "expedited": "14.99",
                 "overnight": "24.99"}


def schema(table: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(SCHEMAS[table])

# Declared column defaults, applied when an export omits the column. Times
# default to the load's as_of; expires_at, ended_at and converted_at have none.
DEFAULTS: dict[str, dict[str, object]] = {
    "addresses": {"country": "US", "is_default": False},
    "products": {"stock_quantity": 0},
    "carts": {"is_active": True, "converted_to_order": False},
    "cart_items": {"quantity": 1},
    "store_orders": {"status": "pending", "tax_amount": "0.00", "shipping_fee": "0.00"},
    "payments": {"payment_status": "pending"},
    "return_lines": {"return_status": "initiated", "restocking_fee": "0.00",
                     "refund_status": "pending"},
}
TIME_DEFAULT_COLUMNS = ("created_at", "updated_at", "order_date", "added_at",
                        "transaction_date", "return_date", "last_active_at")
