"""pitwall: a Spark-native engine for motor-racing results and fantasy-league scoring.

The library turns landed API responses (race results, sprint results, season
calendars, driver lists) and exported worksheet tabs of player picks into typed,
season-partitioned tables, scores every pick against a points table, and derives
standings and league analytics from them.  Every job is a declarative DataFrame
plan: nothing is collected to the driver and no row passes through Python unless
an operator genuinely needs per-group numeric code.

Layout:

* ``sources``   - explicit schemas and readers for landed tables, JSON payloads and CSV
* ``functions`` - reusable Column expressions (names, whole numbers, time zones, ...)
* ``operators`` - DataFrame -> DataFrame building blocks (parse, choose, flatten, score, ...)
* ``plans``     - jobs with side effects: loads, refreshes, exports, and the named queries
* ``streaming`` - the same loads driven by Structured Streaming with checkpoints
"""

__version__ = "0.1.0"
