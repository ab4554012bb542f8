"""stakeflow: institutional-ownership analytics on Spark.

Turns quarterly 13F holdings reports, a monthly stock file, a security
identifier history and a manager classification file into a stock-by-quarter
panel of institutional ownership (owners, shares, concentration, change in
breadth, ownership by investor type) plus the analyses built on it.

Every public function takes and returns Spark DataFrames; nothing is pulled
through the driver.
"""

from stakeflow.config import Params

__all__ = ["Params"]
