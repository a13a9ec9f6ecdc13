"""basketlens: consumer-panel analytics on Spark.

Household panelists scan grocery receipts; the extracted receipt lines are
cleaned into a star schema (calendar, store, brand, category and panelist
dimensions around a line-grain fact) and rolled up into market metrics such as
penetration, purchase frequency, category share, reference prices and panel
health. Master-data jobs resolve messy brand and store names by vector and
fuzzy matching, data-quality checks guard every build, and exporters deliver
filtered client extracts.

Every operator is a DataFrame-in, DataFrame-out transformation that Spark plans
and runs; nothing is collected to the driver.
"""

__version__ = "0.1.0"
