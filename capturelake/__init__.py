"""capturelake: land message-capture archives as analytics tables with Spark.

A capture archive holds Avro files written by a message broker's capture feature, laid out as
``<partition>/yyyy/MM/dd/HH/mm/ss.avro``. Each record carries a binary JSON body. Two families of
jobs live here:

* change-data jobs split database change messages into one change log per configured source
  table (soft deletes, business-date cancellations, full refreshes, audit columns), and derive
  current-state, history and monitoring tables from them;
* clickstream jobs flatten page events into one wide table and derive visit, funnel and traffic
  reports.

Everything is expressed with DataFrame operations so Catalyst plans it; Python runs only on the
driver to assemble plans, except where a model is trained.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
