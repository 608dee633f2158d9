"""Run parameters used when a job is started without explicit ones."""

import datetime as dt

# Processing date of the nightly runs.
AS_OF = dt.date(2025, 1, 15)
# Processing date of the monthly correction run (December 2024 is open).
CORRECTIONS_AS_OF = dt.date(2024, 12, 15)
# Calculation period of the commission runs: December 2024.
RUN_PERIOD_SEQ = 2533274790395924
# Date at which the portfolio is read by the point-in-time queries.
PORTFOLIO_DATE = dt.date(2024, 6, 30)
# First and last month of the report on brokers' books.
BOOKS_FROM, BOOKS_TO = dt.date(2023, 1, 1), dt.date(2024, 12, 1)
