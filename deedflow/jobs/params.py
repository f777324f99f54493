"""Standard parameters of the scheduled jobs.

The operators take every parameter as an argument; the jobs in this package pin them
here so that a rerun of the same job gives the same result.
"""

from __future__ import annotations

import datetime as dt

from deedflow.operators.search import SearchCriteria

# Run date of the published extract and the reports derived from it.
RUN_DATE = dt.date(2024, 6, 12)
# Contracts before this date are dropped by the cleaning step.
EARLIEST = dt.date(1990, 1, 1)
# Release calendar: yearly files of this many previous years, and weekly files
# landed more than this many days before the run date.
YEARS_TO_COLLECT = 35
RECENT_DAYS_TO_EXCLUDE = 14

# Sales from this day on are valued by what was paid before it.
VALUATION_START = dt.date(2023, 1, 1)
# The day up to which landed lines count when the final monthly volumes are estimated.
VOLUME_DATE = dt.date(2024, 6, 30)

# The example buyer's search area used by the analysis jobs.
EXAMPLE_SEARCH = SearchCriteria(
    localities=(
        "Kestrel Downs", "Dun Ridge", "Nettle Park", "Rushfield", "Copper Flat",
        "Kestrelfield", "Wickvale", "Elderbrook",
    ),
    exclude_zonings=("IN1", "IN2", "I", "B", "B1", "B2", "B7"),
    exclude_purposes=(
        "Service stations", "Service stati", "Service statio", "Shop", "Hall", "Commercial",
    ),
    post_code_min=2000,
    post_code_max=2300,
    price_max=5000000,
    area_min=100,
    start_date="1990-01-01",
    end_date="2100-01-01",
)

# Single-criterion examples used by the filter jobs.
EXAMPLE_LOCALITIES = EXAMPLE_SEARCH.localities
EXAMPLE_EXCLUDED_ZONINGS = EXAMPLE_SEARCH.exclude_zonings
EXAMPLE_POST_CODES = (2000, 2300)
EXAMPLE_DATE_RANGE = ("2020-01-01", "2023-12-31")
