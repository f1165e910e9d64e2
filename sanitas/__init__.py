"""sanitas: integrity checking and repair of related tables on Apache Spark.

The library finds duplicate keys, orphaned foreign keys, out-of-order audit
times, implausible or inconsistent year spans and prices outside their
bounds; repairs them by cascading deletes, recomputing summaries from the
facts, imputing and capping values and keeping the latest record; and reports
violation counts before and after cleaning.  Every operator is a pure
DataFrame transformation that takes column names, so it works on any schema;
the historical restaurant-menu dataset (menu, menu_page, menu_item, dish and
the item_edits change feed) is the worked configuration in ``sanitas.plans``.
"""

__version__ = "0.1.0"
