"""lapidary: a Spark-native retail warehouse for a jewellery shop.

The library turns the shop's daily feed files (customers, addresses, products,
orders, order lines, likes) into a normalised operational store, builds a
dimensional warehouse (type 2 customer history, product, date and location
dimensions, sales and shipping facts) and answers the shop's reports, all as
DataFrame plans that Spark distributes.

Sub-packages:

* ``sources``   - reading feeds (Parquet, CSV with declared schemas, JDBC).
* ``functions`` - column expressions shared by the plans (money, text keys,
  status normalisation) and dense surrogate keys.
* ``operators`` - table-level building blocks: latest-row snapshots,
  insert-if-new, integrity checks, deletes, type 2 history, sketches.
* ``plans``     - the jobs: operational load, warehouse load, reports,
  data quality, analytics and models, and the pipelines that persist them.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
