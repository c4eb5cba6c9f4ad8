"""settlewise: payment reconciliation and data-quality jobs on Apache Spark.

Card, bank, account and settlement feeds land as raw lines. The library types
them (keeping every rejected line with its reason), stages and conforms them,
builds a star schema with settlement ageing and a live defect register, runs
declarative data checks, and answers reconciliation questions such as how
much money is stuck and which accounts to chase first. Every job is a
DataFrame plan, so Catalyst and adaptive execution pick the physical strategy.
"""

__version__ = "0.1.0"
