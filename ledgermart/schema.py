"""Raw invoice line schemas and constants shared across all layers."""

# Unique position of a line in its export, used as the tiebreaker when ordering lines.
ROW_ID = "source_row"

# The source system sets this flag on lines that must be excluded from the marts.
FLAG = "rnd"

RAW_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "double",
    "country": "string",
    "channel": "string",
    FLAG: "boolean",
}
RAW_COLUMNS = tuple(RAW_TYPES)
BUSINESS_KEY = tuple(name for name in RAW_COLUMNS if name != FLAG)

EXPORT_TYPES = {ROW_ID: "bigint", **RAW_TYPES}
DELIVERY_TYPES = {
    "delivery_row": "bigint",
    "batch_no": "int",
    "received_at": "timestamp_ntz",
    **RAW_TYPES,
}
WORKBOOK_TYPES = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

SALE = "sale"
RETURN = "return"
CANCELLED = "cancelled_sale"
TRADE_TYPES = (SALE, RETURN)

UNKNOWN_PRODUCT = "UNKNOWN PRODUCT"
SERVICE_CATEGORY = "Service / Non-product"
OTHER = "Other"


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
