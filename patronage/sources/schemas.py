"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

_ACCOUNT_SCHEMA = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
}

TABLE_SCHEMAS = {
    "retail_lines": {
        "invoice": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "int",
        "invoice_date": "timestamp",
        "price": "double",
        "customer_id": "bigint",
        "country": "string",
    },
    "campaign_sends": {
        "campaign_id": "string",
        "customer_id": "bigint",
        "send_datetime": "timestamp",
        "send_hour": "smallint",
        "send_dow": "tinyint",
        "opened": "tinyint",
        "clicked": "tinyint",
        "purchased": "tinyint",
        "channel": "string",
    },
    "subscribers": {"subscriber_id": "string", **_ACCOUNT_SCHEMA},
    "subscriber_refreshes": {
        "subscriber_id": "string",
        "refresh_date": "date",
        **_ACCOUNT_SCHEMA,
    },
    "risk_log": {
        "case_id": "bigint",
        "scored_at": "timestamp",
        "score": "double",
        "churned": "int",
        "contract": "string",
        "internet_service": "string",
        "payment_method": "string",
        "senior_citizen": "int",
        "tenure": "int",
        "monthly_charges": "double",
    },
    "media_weeks": {
        "market_id": "bigint",
        "date_week": "date",
        "revenue": "double",
        "tv_spend": "double",
        "ooh_spend": "double",
        "print_spend": "double",
        "facebook_spend": "double",
        "search_spend": "double",
        "newsletter_sends": "double",
        "competitor_index": "double",
        "event_flag": "int",
    },
    "media_draws": {
        "market_id": "bigint",
        "channel": "string",
        "chain_no": "int",
        "draw_no": "int",
        "alpha": "double",
        "lam": "double",
        "beta": "double",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "request_kind": "string",
        "typed_id": "string",
        "market_id": "bigint",
        "shopper": (
            "struct<recency_days:double,frequency:int,modal_hour:int,purchase_hour_entropy:double,"
            "monetary_total:double,monetary_avg:double,purchase_velocity:double,cancellation_rate:double>"
        ),
        "offer": (
            "struct<contract:string,internet_service:string,payment_method:string,tenure:int,"
            "monthly_charges:double,tech_support:int,online_security:int>"
        ),
        "spend": "struct<tv:double,ooh:double,print:double,facebook:double,search:double>",
    },
    "visitor_events": {
        "event_ms": "bigint",
        "visitor_id": "bigint",
        "event_type": "string",
        "item_id": "bigint",
        "transaction_id": "bigint",
    },
    "item_properties": {
        "recorded_ms": "bigint",
        "item_id": "bigint",
        "property_name": "string",
        "property_value": "string",
    },
    "category_tree": {"category_id": "bigint", "parent_id": "bigint"},
}

# Source CSV headers that differ from their column names by more than case, spaces or underscores.
HEADER_ALIASES = {
    "retail_lines": {"UnitPrice": "price"},
    "subscribers": {"customerID": "subscriber_id"},
    "subscriber_refreshes": {"customerID": "subscriber_id"},
    "visitor_events": {"timestamp": "event_ms", "event": "event_type"},
    "item_properties": {
        "timestamp": "recorded_ms",
        "property": "property_name",
        "value": "property_value",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
