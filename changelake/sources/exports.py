"""Reader for a directory of the shop's table exports and topic dumps, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.sources.topics import TopicDump

SCHEMAS = {
    "order_topic": schemas.MESSAGE,
    "order_flat_topic": schemas.MESSAGE,
    "shop_topics": schemas.MESSAGE,
    "dead_letters": schemas.MESSAGE_WITH_HEADERS,
    "consumer_commits": schemas.COMMITS,
    "order_log": schemas.ORDER_LOG,
    "shop_orders": schemas.ORDERS,
    "shop_order_items": schemas.ORDER_ITEMS,
    "shop_customers": schemas.CUSTOMERS,
    "shop_products": schemas.PRODUCTS,
    "customer_intake": schemas.CUSTOMER_REQUESTS,
    "order_intake": schemas.ORDER_REQUESTS,
}

DATA_DUMPS = ("order_topic", "order_flat_topic", "shop_topics")
ALL_DUMPS = (*DATA_DUMPS, "dead_letters")

# Topics contained in the shop_topics dump.
CUSTOMER_TOPIC = "shopdb.store.customers"
PRODUCT_TOPIC = "shopdb.store.products"
ITEM_TOPIC = "shopdb.store.order_items"


@dataclass(frozen=True)
class ExportReader:
    """Reads exported tables with explicit schemas to avoid opening files for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def source(self, *dumps: str) -> TopicDump:
        """Combine the named dumps into a single topic source."""
        return TopicDump([self.path(name) for name in dumps])

    def messages(self, *dumps: str) -> DataFrame:
        """Read and union the messages of the named dumps, without headers."""
        return self.source(*dumps).read(self.spark)

    def shop_topic(self, topic: str) -> DataFrame:
        """Read one topic's messages from the shop_topics dump."""
        return self.table("shop_topics").where(F.col("topic") == topic)
