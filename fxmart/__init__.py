"""fxmart: multi-currency retail transaction analytics on Spark.

The library stages landed invoice lines, a country-to-currency list and
GBP-based exchange-rate replies, types and checks them, builds a star schema
(dim_country, dim_date, dim_fx_rate, fact_transaction) and serves reports that
price every line in GBP and in the customer's local currency with exact
decimal arithmetic.

Every public operator is a DataFrame -> DataFrame function; reading and
writing happen at the edges (``fxmart.sources`` and ``fxmart.plans.warehouse``).
"""

BASE_CURRENCY = "GBP"
SPAN_START = "2009-12-01"
SPAN_END = "2011-12-09"
