"""Schemas of the shop's tables and their change data capture (CDC) messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Project ``schema`` to the named fields. Parsing JSON with the result skips all other fields."""
    return StructType([schema[name] for name in names])


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with ``fields`` added, overriding the type of any that already exist."""
    return build_struct(**{field.name: field.dataType for field in schema} | fields)


CUSTOMERS = build_struct(
    customer_id=BIGINT,
    email=STRING,
    first_name=STRING,
    last_name=STRING,
    phone=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
PRODUCTS = build_struct(
    product_id=BIGINT,
    product_name=STRING,
    category=STRING,
    price=MONEY,
    stock_quantity=INT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
ORDERS = build_struct(
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=TIMESTAMP,
    status=STRING,
    total_amount=MONEY,
    shipping_address=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
ORDER_ITEMS = build_struct(
    order_item_id=BIGINT,
    order_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    unit_price=MONEY,
    subtotal=MONEY,
    created_at=TIMESTAMP,
)

# Order and customer fields that a change event can modify.
ORDER_FIELDS = (
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "shipping_address",
)
CUSTOMER_FIELDS = ("email", "first_name", "last_name", "phone")


@dataclass(frozen=True)
class CapturedTable:
    """A CDC source table whose changes are published to the topic suffixed with its name."""

    name: str
    key: str
    schema: StructType

    def only(self, *names: str) -> CapturedTable:
        """Return a copy that decodes only the primary key and the named columns."""
        return CapturedTable(
            self.name, self.key, select_fields(self.schema, self.key, *names)
        )


CAPTURED_CUSTOMERS = CapturedTable("customers", "customer_id", CUSTOMERS)
CAPTURED_PRODUCTS = CapturedTable("products", "product_id", PRODUCTS)
CAPTURED_ORDERS = CapturedTable("orders", "order_id", ORDERS)
CAPTURED_ITEMS = CapturedTable("order_items", "order_item_id", ORDER_ITEMS)
CAPTURED_TABLES = (
    CAPTURED_CUSTOMERS,
    CAPTURED_PRODUCTS,
    CAPTURED_ORDERS,
    CAPTURED_ITEMS,
)

MESSAGE = build_struct(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=INT,
    msg_offset=BIGINT,
    msg_time=TIMESTAMP,
    msg_time_type=INT,
)
HEADERS = ArrayType(build_struct(header_key=STRING, header_value=BINARY))
MESSAGE_WITH_HEADERS = extend_schema(MESSAGE, headers=HEADERS)
COMMITS = build_struct(
    consumer_group=STRING,
    topic=STRING,
    msg_partition=INT,
    next_offset=BIGINT,
    committed_at=TIMESTAMP,
)

TOPIC_PARTITION = ("topic", "msg_partition")
MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
# Sort by timestamp first: offsets are only comparable within a partition, and a key can move between partitions.
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")
CHANGE_ORDER = ("ts_ms", "msg_partition", "msg_offset")

# CDC operation codes: create, update, delete, snapshot read.
CREATE, UPDATE, DELETE, SNAPSHOT_READ = OPERATIONS = ("c", "u", "d", "r")

ORDER_IMAGE = build_struct(
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=BIGINT,
    status=STRING,
    total_amount=DOUBLE,
    shipping_address=STRING,
)
ORDER_KEY = select_fields(ORDER_IMAGE, "order_id")
ARCHIVED_ORDER = extend_schema(ORDER_IMAGE, total_amount=STRING)
FLAT_ORDER = extend_schema(
    ARCHIVED_ORDER, order_date=STRING, created_at=STRING, updated_at=STRING
)


def order_image_schema(*names: str) -> StructType:
    """Return the order row image schema with only ``order_id`` and the named fields."""
    return select_fields(ORDER_IMAGE, "order_id", *names)


def envelope(
    before: StructType = ORDER_IMAGE, after: StructType = ORDER_IMAGE
) -> StructType:
    """Build a CDC envelope schema from the given before and after row image schemas."""
    return build_struct(before=before, after=after, op=STRING, ts_ms=BIGINT)


ORDER_LOG = build_struct(
    log_id=BIGINT,
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=TIMESTAMP,
    status=STRING,
    total_amount=DOUBLE,
    shipping_address=STRING,
    operation=STRING,
    event_time=TIMESTAMP,
    processed_time=TIMESTAMP,
)

CUSTOMER_REQUESTS = build_struct(
    request_id=BIGINT,
    received_at=TIMESTAMP,
    customer_id=BIGINT,
    email=STRING,
    first_name=STRING,
    last_name=STRING,
    phone=STRING,
)
ORDER_REQUESTS = build_struct(request_id=BIGINT, received_at=TIMESTAMP, payload=STRING)
ORDER_PAYLOAD = select_fields(ARCHIVED_ORDER, *ORDER_FIELDS)
REQUEST_ORDER = ("received_at", "request_id")
