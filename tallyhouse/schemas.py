"""Declared schemas of the raw inputs, the normalized tables and the facts."""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.TimestampType(), T.BooleanType())


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs as delivered.
DOCUMENT = struct(("file_name", S), ("modified_at", TS), ("content", S))
FEED = struct(("src_file", S), ("src_pos", L), ("file_modified", TS), ("date", S),
              ("cust", S), ("prod", S), ("qty", S), ("amount", S), ("country", S),
              ("rep_id", S))

# The seven text fields of one sale record, in output order.
RECORD_FIELDS = ["date", "cust", "prod", "qty", "amount", "country", "rep_id"]

# Normalized tables.
PRODUCTS = struct(("prodID", L), ("prod", S))
REPS = struct(("repID", I), ("firstName", S), ("lastName", S), ("territory", S))
CUSTOMERS = struct(("custID", L), ("cust", S), ("country", S))
SALESTXN = struct(("txnID", L), ("prodID", L), ("custID", L), ("repID", S), ("date", D),
                  ("qty", I), ("amount", I))
REJECTS = struct(("src_file", S), ("src_pos", L), ("reason", S), ("date", S), ("cust", S),
                 ("prod", S), ("qty", S), ("amount", S), ("country", S), ("rep_id", S))

# Calendar view of the transactions and the two fact tables.
SALES_CALENDAR = struct(("txnID", L), ("prodID", L), ("custID", L), ("repID", S), ("date", D),
                        ("amount", I), ("year", I), ("month", I), ("quarter", S))
PRODUCT_FACTS = struct(("prodID", L), ("prodName", S), ("year", I), ("quarter", S),
                       ("month", I), ("region", S), ("totalSold", L))
REP_FACTS = struct(("repID", I), ("firstName", S), ("lastName", S), ("territory", S),
                   ("year", I), ("quarter", S), ("month", I), ("prodName", S),
                   ("totalSold", L))

# Column types of the external SQL warehouse (text widths and integer kinds).
TEXT_LIMITS = {
    ("products", "prod"): 255, ("customers", "cust"): 255, ("customers", "country"): 255,
    ("reps", "firstName"): 255, ("reps", "lastName"): 255, ("reps", "territory"): 255,
    ("product_facts", "prodName"): 255, ("product_facts", "region"): 255,
    ("product_facts", "quarter"): 30,
    ("rep_facts", "firstName"): 255, ("rep_facts", "lastName"): 255,
    ("rep_facts", "territory"): 255, ("rep_facts", "prodName"): 255,
    ("rep_facts", "quarter"): 30,
}
INT32_LIMITS = {("product_facts", "totalSold"): 2147483647, ("rep_facts", "totalSold"): 2147483647}
