"""loanwatch: monthly retail credit-risk monitoring on Spark.

From month-end loan snapshots, credit-bureau records and macro indicators the
package builds vintage cubes, delinquency and roll rates and borrower risk
shares; splits delinquency into loan-age, calendar-period and origination-cohort
effects with a Poisson age-period-cohort model; and forecasts the market-driven
period effect six months ahead with trend labels and alert levels.

Every operator is a function from DataFrames to DataFrames. Optional segment
keys (``by=("area_code",)``) run the same monthly logic for many portfolios in
one partitioned Spark job.
"""

__version__ = "0.1.0"
