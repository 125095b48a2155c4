"""Schemas and keys of the lake's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored daily price table, keyed on (ticker, dt).
PRICE_COLUMNS = ["ticker", "dt", "open", "high", "low", "close", "adj_close", "volume"]
PRICE_KEY = ["ticker", "dt"]
PRICE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# Vendor bar fields, in the order the raw store keeps them.
RAW_BAR_FIELDS = ["date", "open", "high", "low", "close", "volume", "adjOpen", "adjHigh",
                  "adjLow", "adjClose", "adjVolume", "divCash", "splitFactor"]
_LONG_BAR_FIELDS = {"volume", "adjVolume"}

# One bar element of a vendor price response body.
VENDOR_BAR_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(f, T.LongType() if f in _LONG_BAR_FIELDS else T.DoubleType())
       for f in RAW_BAR_FIELDS[1:]]
)
# The same as it stands in JSON, where a whole number may be written 100.0 or 1.5e6.
JSON_BAR_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DecimalType(38, 6) if f.name in _LONG_BAR_FIELDS else f.dataType)
     for f in VENDOR_BAR_SCHEMA.fields]
)

# A company profile response body; other fields stay in the raw body text.
PROFILE_BODY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("ipo", T.StringType()),
    T.StructField("marketCapitalization", T.DoubleType()),
    T.StructField("shareOutstanding", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("weburl", T.StringType()),
])

RAW_STORE_SCHEMA = T.StructType(
    [T.StructField("pos", T.IntegerType()), *VENDOR_BAR_SCHEMA.fields,
     T.StructField("response_id", T.LongType()), T.StructField("ticker", T.StringType())]
)

PROFILE_COLUMNS = ["ticker", "name", "market_cap", "industry", "fetched_at", "body"]

# One fact object of a company-facts document. Every field is read as text so
# that odd values (a text ``val``, a string ``fy``) survive parsing.
FACT_SCHEMA = T.StructType([
    T.StructField(f, T.StringType())
    for f in ["accn", "start", "end", "val", "filed", "fy", "fp", "form", "frame"]
])

CONCEPT_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("units", T.MapType(T.StringType(), T.ArrayType(FACT_SCHEMA))),
])

# A company-facts document: namespace -> concept -> {label, description, units}.
FACTS_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("cik", T.StringType()),
    T.StructField("entityName", T.StringType()),
    T.StructField("facts", T.MapType(T.StringType(), T.MapType(T.StringType(), CONCEPT_SCHEMA))),
])

# Mart concept names and the columns they fill.
MART_METRICS = {
    "shares_out": "EntityCommonStockSharesOutstanding",
    "eps_diluted": "EarningsPerShareDiluted",
    "revenue": "Revenues",
    "net_income": "NetIncomeLoss",
}

# The same figures by full concept name and unit.
HEADLINE_FACTS = {
    "shares_out": ("dei:EntityCommonStockSharesOutstanding", "shares"),
    "eps_diluted": ("us-gaap:EarningsPerShareDiluted", "USD/shares"),
    "revenue": ("us-gaap:Revenues", "USD"),
    "net_income": ("us-gaap:NetIncomeLoss", "USD"),
}

# Filing forms whose facts feed the quarterly mart.
PERIODIC_FORMS = ["10-Q", "10-K"]
