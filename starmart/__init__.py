"""starmart: a Spark-native sales and purchasing warehouse.

The package merges two differently shaped source exports into a star schema
(four dimensions, two facts), repairs and checks its keys, reports on revenue,
freight tax and delivery, and answers cube-style queries with subtotals, date
drill-down and calculated measures. Every step is a DataFrame transformation
that Spark plans and runs in parallel; see ``starmart.jobs`` for the entry
points, one per report or load job.
"""

__all__ = ["jobs"]
