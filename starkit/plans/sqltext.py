"""Building blocks of the reference SQL kept beside each job.

The SQL states what a job returns over the raw tables (registered as views
under their own names) in plain DuckDB dialect; tests run it and compare.
"""

from __future__ import annotations

# Current sales: per sale_id the row of its greatest batch_id; customers
# without verbatim repeats.
CURRENT_SALES_CTE = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM sales_batches)
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC) = 1
),
cust AS (SELECT DISTINCT * FROM customer_master)
"""


def with_current(body: str) -> str:
    """Prefix ``body`` (which may continue the WITH list after a comma) with the CTEs."""
    return "WITH " + CURRENT_SALES_CTE + body


def ratio(num: str, den: str, scale: int, precision: int) -> str:
    """Exact ``num / den`` rounded half away from zero, as DECIMAL(precision, scale).

    Both operands have at most two decimal places; the arithmetic runs on
    whole numbers of hundredths so that no double rounding creeps in.
    """
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {10 ** scale} * sign(CAST(({den}) * 100 AS HUGEINT)))"
    d = f"abs(CAST(({den}) * 100 AS HUGEINT))"
    units = f"(sign({n}) * ((abs({n}) * 2 + {d}) // (2 * {d})))"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST({units} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{scale})) END)"
