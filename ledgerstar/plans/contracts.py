"""Record contracts of the CSV entities, as named boolean column rules.

Rules apply to the text exactly as read: nothing is trimmed first, so a lone
space passes a "at least one character" rule. Every payload column is
required except ``segment``, which older files lack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.casts import is_digits, is_money, positive_id

# Longest accepted text, in characters; any other column allows 50.
MAX_LENGTH = {
    "email": 200, "product_name": 200,
    "first_name": 100, "last_name": 100, "phone": 100, "city": 100, "country": 100,
    "category": 100,
}
DEFAULT_MAX_LENGTH = 50

ID_COLUMNS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id", "customer_id"],
    "order_lines": ["order_id", "product_id", "quantity"],
}
NON_EMPTY = {"first_name", "last_name", "product_name"}
OPTIONAL = {"segment"}


def _length_ok(name: str) -> Column:
    return F.length(F.col(name)) <= MAX_LENGTH.get(name, DEFAULT_MAX_LENGTH)


def column_rule(entity: str, name: str) -> Column:
    c = F.col(name)
    rule = _length_ok(name)
    if name in ID_COLUMNS[entity]:
        rule = rule & positive_id(name)
    elif name == "stock":
        rule = rule & is_digits(name)
    elif name in ("price", "total_price"):
        rule = rule & is_money(name)
    if name in NON_EMPTY:
        rule = rule & (F.length(c) >= 1)
    if name in OPTIONAL:
        rule = c.isNull() | rule
    return rule


def entity_rules(entity: str, columns: list[str]) -> dict[str, Column]:
    return {name: column_rule(entity, name) for name in columns}


# Delivery header spellings accepted for each CSV entity, mapped to our column names.
HEADER_ALIASES = {
    "customers": {"CustomerID": "customer_id", "FirstName": "first_name", "LastName": "last_name",
                  "Email": "email", "Phone": "phone", "City": "city", "Country": "country",
                  "Segment": "segment"},
    "products": {"ProductID": "product_id", "ProductName": "product_name", "Category": "category",
                 "Price": "price", "Stock": "stock"},
    "orders": {"OrderID": "order_id", "CustomerID": "customer_id", "OrderDate": "order_date",
               "Status": "status"},
    "order_lines": {"OrderID": "order_id", "ProductID": "product_id", "Quantity": "quantity",
                    "TotalPrice": "total_price"},
}


def normalize_headers(df, entity: str, keep: tuple[str, ...] = ()):
    """Select the entity's columns by either spelling, named in snake case;
    other columns are dropped (except ``keep``). A column missing under both
    spellings comes back as null, which the contract then rejects."""
    from ledgerstar.sources.landing import PAYLOAD_COLUMNS
    by_alias = {v: k for k, v in HEADER_ALIASES[entity].items()}
    present = set(df.columns)
    cols = []
    for name in PAYLOAD_COLUMNS[entity]:
        if name in present:
            cols.append(F.col(name))
        elif by_alias.get(name) in present:
            cols.append(F.col(by_alias[name]).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*[F.col(k) for k in keep if k in present], *cols)
