"""Event schema, graph constants and streaming defaults."""

# Action codes as emitted by producers. OFFER labels seller-to-product edges.
LIKE = "AIME"
INTENT = "VOUT"
PURCHASE = "ACHAT"
OFFER = "PROPOSE"
USER_ACTIONS = (LIKE, INTENT, PURCHASE)

# Maps each vertex type to the event column that holds its id.
ROLES = {"user": "user_id", "product": "product_id", "seller": "seller_id"}

EVENT_TYPES = {
    "event_time": "timestamp",
    "user_id": "string",
    "user_city": "string",
    "product_id": "string",
    "product_cat": "string",
    "seller_id": "string",
    "action_type": "string",
    "price": "double",
}
EVENT_FIELDS = tuple(EVENT_TYPES)
EVENT_DDL = ", ".join(f"{name} {data_type}" for name, data_type in EVENT_TYPES.items())

# Maps each event column to its JSON key in a landing file.
JSON_KEYS = {name: name for name in EVENT_FIELDS} | {"event_time": "timestamp"}

# Default window duration, watermark delay and trigger interval for the live jobs.
WINDOW_SECONDS = 10
LATENESS_SECONDS = 30
TRIGGER_SECONDS = 10
