"""tripmart: a taxi-trip warehouse on Spark DataFrames.

Trips are cleaned against a district's parish boundaries, each end is placed
at a nearby stand, in a parish or outside, and the result is summed into a
star schema with grain hour x location x taxi, from which the reports read.
"""

__version__ = "0.1.0"
