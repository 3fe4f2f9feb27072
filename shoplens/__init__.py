"""shoplens: customer and product analytics for a small online business, on Spark.

The library turns three raw inputs into analysis tables:

* a CRM payment export  -> customer profiles (journey, RFM scores and segment,
  churn flag, lifetime value) and the reports built on them;
* landed product responses of the shop's GraphQL interface -> a typed catalog
  and its history;
* landed order responses -> typed orders, discounts and order lines, the
  discount-allocated sales table and the product-launch measures.

Every function is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation built on Spark's own expressions, so Catalyst plans, prunes and
distributes the work.  ``shoplens.jobs`` binds them to tables in a folder.
"""

__all__ = ["session", "jobs"]
