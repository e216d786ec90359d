"""The credit book over time: roll rates between payment statuses and losses by opening month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.payments import status_moves, vintages
from riskframe.plans.credit import CREDIT_HISTORY_LOAD_SQL, usable_history
from riskframe.sources.tables import read_table


def status_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often accounts move from each payment status to each other one within a month."""
    return status_moves(usable_history(read_table(spark, folder, "credit_months")))


def credit_vintage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accounts ever 60 or more days overdue, by opening month and account age."""
    return vintages(usable_history(read_table(spark, folder, "credit_months")))


STATUS_MIGRATION_SQL = f"""
WITH h AS ({CREDIT_HISTORY_LOAD_SQL}),
m AS (SELECT ID, MONTHS_BALANCE AS month, max(instr('XC012345', status)) AS place FROM h GROUP BY ALL),
p AS (SELECT substr('XC012345', a.place, 1) AS from_status, substr('XC012345', b.place, 1) AS to_status, count(*) AS n
      FROM m a JOIN m b ON a.ID = b.ID AND b.month = a.month + 1 GROUP BY ALL)
SELECT from_status, to_status, n, n / sum(n) OVER (PARTITION BY from_status) AS share FROM p
"""

CREDIT_VINTAGE_SQL = f"""
WITH h AS ({CREDIT_HISTORY_LOAD_SQL}),
a AS (SELECT ID, min(MONTHS_BALANCE) AS opened FROM h GROUP BY ID),
g AS (SELECT opened, unnest(range(0, 1 - opened)) AS age FROM (SELECT DISTINCT opened FROM a))
SELECT g.opened, CAST(g.age AS INTEGER) AS age, count(*) AS n_accounts,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM h WHERE h.ID = a.ID AND overdue = 1 AND MONTHS_BALANCE <= g.opened + g.age)) AS n_bad,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM h WHERE h.ID = a.ID AND overdue = 1 AND MONTHS_BALANCE <= g.opened + g.age))
         / count(*) AS bad_rate
FROM g JOIN a USING (opened) GROUP BY ALL
"""
