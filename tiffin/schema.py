"""The data model. Each table is defined once; readers, parsers, DDL and audits derive from it."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column with its SQL type and its source name in CSV headers and JSON payloads."""

    name: str
    declared_type: str
    sender_name: str | None = None
    refers_to: str | None = None

    @property
    def max_length(self) -> int | None:
        """The length limit of a VARCHAR column in code points; None for other types."""
        base_type, _, length = self.declared_type.partition("(")
        return int(length.rstrip(")")) if base_type == "varchar" else None

    @property
    def spark_type(self) -> str:
        """The column's DataFrame type, with VARCHAR mapped to string."""
        return "string" if self.max_length else self.declared_type


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key. Key constraints are declared but not enforced."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for DataFrame readers."""
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def without_length_limits(self) -> Table:
        return Table(
            self.name,
            tuple(
                replace(field, declared_type=field.spark_type) for field in self.fields
            ),
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table for one entity type: customers, restaurants or drivers."""

    kind: str

    @property
    def name_column(self) -> str:
        return f"{self.kind}_name"

    @property
    def extract(self) -> Table:
        """The table that archives this dimension's raw CSV extracts, one row per line."""
        fields = (
            Field("file_name", "string"),
            Field("line_no", "bigint"),
            Field("line_text", "string"),
        )
        return Table(f"{self.kind}_csv", fields)


CUSTOMERS = Dimension(
    "dim_customers",
    (
        Field("customer_id", "bigint", "CustomerID"),
        Field("customer_name", "varchar(255)", "CustomerName"),
        Field("customer_email", "varchar(255)", "CustomerEmail"),
        Field("customer_phone", "varchar(50)", "CustomerPhone"),
        Field("customer_address", "varchar(500)", "CustomerAddress"),
        Field("registration_date", "date", "RegistrationDate"),
    ),
    kind="customer",
)

RESTAURANTS = Dimension(
    "dim_restaurants",
    (
        Field("restaurant_id", "bigint", "RestaurantID"),
        Field("restaurant_name", "varchar(255)", "RestaurantName"),
        Field("cuisine_type", "varchar(100)", "CuisineType"),
        Field("restaurant_address", "varchar(500)", "RestaurantAddress"),
        Field("restaurant_rating", "decimal(3,1)", "RestaurantRating"),
    ),
    kind="restaurant",
)

DRIVERS = Dimension(
    "dim_drivers",
    (
        Field("driver_id", "bigint", "DriverID"),
        Field("driver_name", "varchar(255)", "DriverName"),
        Field("driver_phone", "varchar(50)", "DriverPhone"),
        Field("driver_vehicle_type", "varchar(50)", "DriverVehicleType"),
        Field("vehicle_id", "varchar(50)", "VehicleID"),
        Field("driver_rating", "decimal(3,1)", "DriverRating"),
    ),
    kind="driver",
)

DIMENSIONS = (CUSTOMERS, RESTAURANTS, DRIVERS)

# Historical full snapshots of the restaurant dimension; snapshot_date is the effective date.
RESTAURANT_SNAPSHOTS = Table(
    "restaurant_snapshots", (*RESTAURANTS.fields, Field("snapshot_date", "date"))
)

ORDERS = Table(
    "fact_orders",
    (
        Field("order_id", "bigint", "OrderID"),
        Field("customer_id", "bigint", "CustomerID", refers_to=CUSTOMERS.name),
        Field("restaurant_id", "bigint", "RestaurantID", refers_to=RESTAURANTS.name),
        Field("driver_id", "bigint", "DriverID", refers_to=DRIVERS.name),
        Field("order_date", "timestamp_ntz", "OrderDate"),
        Field("delivery_time", "int", "DeliveryTime"),
        Field("order_value", "decimal(8,2)", "OrderValue"),
        Field("delivery_fee", "decimal(8,2)", "DeliveryFee"),
        Field("tip_amount", "decimal(8,2)", "TipAmount"),
        Field("order_status", "varchar(50)", "OrderStatus"),
    ),
)

STAR_TABLES = (*DIMENSIONS, ORDERS)

RECORDS = Table(
    "order_records",
    (
        Field("sequence_number", "bigint"),
        Field("shard_no", "int"),
        Field("partition_key", "string"),
        Field("arrived_at", "timestamp_ntz"),
        Field("payload", "binary"),
    ),
)

# Sort columns that order stream records by arrival.
ARRIVAL_ORDER = ("arrived_at", "sequence_number")

# Order statuses emitted by producers.
PROCESSING = "Processing"
ON_THE_WAY = "On the way"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
STATUSES = (PROCESSING, ON_THE_WAY, DELIVERED, CANCELLED)

# Inclusive (min, max) bounds for each order measure.
VALID_RANGES = {
    "delivery_time": (15, 60),
    "order_value": (10, 100),
    "delivery_fee": (2, 10),
    "tip_amount": (0, 20),
}
