"""seatwise: course-registration data work on Apache Spark.

The package loads and validates the registration tables, decides seat
requests in batch and in streams, and reports on students, courses,
timetables, seats and grades. Every job is a function from DataFrames (or
a table folder) to a DataFrame, so Catalyst plans all of it.

Layout:

* ``sources``   - table schemas, readers and writers, workspace folders.
* ``functions`` - column expressions: names, levels, time text, checks, AES.
* ``operators`` - reusable relational building blocks: validation rules,
  consecutive ids, seat allocation, prerequisite graphs, timetable clashes.
* ``plans``     - the named jobs: loads, audits, reports, analytics.
* ``streaming`` - Structured Streaming jobs over the request feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
