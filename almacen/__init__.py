"""almacen: retail sales analytics on Spark.

Raw landing records of customers, products, orders and order lines flow through
three layers:

* bronze: every landed record, typed, with rescued values and lineage;
* silver: cleaned, typed, first-seen deduplicated entities that passed their
  data-quality rules;
* gold: a star schema (three dimensions and a sales fact) and the reports built
  on it.

Every transformation is a ``DataFrame -> DataFrame`` function, so the same code
serves batch recomputation and the incremental (Structured Streaming) refresh.
"""

__version__ = "0.1.0"
