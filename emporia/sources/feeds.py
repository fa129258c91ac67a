"""The ten feeds of the marketplace lake and how each one is typed.

A feed is one recurring CSV export.  Its *table* name is the name of the export and of
its bronze table; its *entity* name is the name of its silver table.  The typing lists
say which columns are stripped, parsed as numbers and parsed as timestamps; columns not
listed pass through, and listed columns absent from a table are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

# Lineage columns stamped on every landed row, in their canonical order.
LINEAGE = ("ingestion_timestamp", "ingestion_date", "source_file", "data_source")


@dataclass(frozen=True)
class Feed:
    entity: str
    table: str
    domain: str
    strip: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    business_key: tuple[str, ...] = ()
    required: bool = True
    columns: tuple[str, ...] = ()
    #: Whether text of the feed may hold line breaks.  Exports without any are read in pieces.
    line_breaks: bool = True

    @property
    def typed_columns(self) -> tuple[str, ...]:
        return self.strip + self.numbers + self.timestamps


ORDERS = Feed(
    entity="orders",
    table="shop_orders",
    domain="ecommerce",
    strip=("order_id", "customer_id", "order_status"),
    timestamps=(
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    business_key=("order_id",),
    columns=(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    line_breaks=False,
)
CUSTOMERS = Feed(
    entity="customers",
    table="shoppers",
    domain="ecommerce",
    strip=("customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"),
    columns=("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
)
PRODUCTS = Feed(
    entity="products",
    table="products",
    domain="ecommerce",
    strip=("product_id", "product_category_name"),
    numbers=(
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    columns=(
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ),
)
SELLERS = Feed(
    entity="sellers",
    table="sellers",
    domain="ecommerce",
    strip=("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"),
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
MARKETING = Feed(
    entity="marketing",
    table="campaigns",
    domain="marketing",
    required=False,
    columns=(
        "campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget", "spend", "impressions",
        "link_clicks", "conversions", "target_state", "product_category_name",
    ),
)
GEOLOCATION = Feed(
    entity="geolocation",
    table="geolocation",
    domain="ecommerce",
    strip=("geolocation_city", "geolocation_state", "geolocation_zip_code_prefix"),
    numbers=("geolocation_lat", "geolocation_lng"),
    required=False,
    columns=(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    ),
)
ITEMS = Feed(
    entity="items",
    table="order_lines",
    domain="ecommerce",
    strip=("order_id", "product_id", "seller_id"),
    numbers=("order_item_id", "price", "freight_value"),
    columns=("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    line_breaks=False,
)
PAYMENTS = Feed(
    entity="payments",
    table="payments",
    domain="ecommerce",
    strip=("order_id", "payment_type"),
    numbers=("payment_sequential", "payment_installments", "payment_value"),
    columns=("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    line_breaks=False,
)
REVIEWS = Feed(
    entity="reviews",
    table="reviews",
    domain="ecommerce",
    strip=("review_id", "order_id"),
    numbers=("review_score",),
    timestamps=("review_creation_date", "review_answer_timestamp"),
    columns=(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ),
)
CATEGORIES = Feed(
    entity="categories",
    table="categories",
    domain="ecommerce",
    strip=("product_category_name", "product_category_name_english"),
    required=False,
    columns=("product_category_name", "product_category_name_english"),
)

# Landing order of a full ingestion run.
FEEDS: tuple[Feed, ...] = (
    ORDERS, CUSTOMERS, PRODUCTS, SELLERS, MARKETING, GEOLOCATION, ITEMS, PAYMENTS, REVIEWS, CATEGORIES,
)
BY_ENTITY = {f.entity: f for f in FEEDS}
BY_TABLE = {f.table: f for f in FEEDS}
ECOMMERCE = tuple(f for f in FEEDS if f.domain == "ecommerce")


def feed(name: str) -> Feed:
    """Look a feed up by entity name (``orders``) or table name (``shop_orders``)."""
    if name in BY_ENTITY:
        return BY_ENTITY[name]
    if name in BY_TABLE:
        return BY_TABLE[name]
    raise KeyError(f"unknown feed {name!r}")


def canonical_order(columns: list[str], feed: Feed | None = None) -> list[str]:
    """Payload columns in the feed's export order (unknown ones after, as found), then
    the lineage columns in canonical order."""
    payload = payload_columns(columns)
    known = [c for c in (feed.columns if feed else ()) if c in payload]
    return known + [c for c in payload if c not in known] + [c for c in LINEAGE if c in columns]


def payload_columns(columns: list[str]) -> list[str]:
    """Columns of a landed table that came from the export (lineage excluded)."""
    return [c for c in columns if c not in LINEAGE]
