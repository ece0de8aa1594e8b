"""aeroprism: Spark DataFrame operators and MLlib stages for rare-event modelling.

The worked example is flight-cancellation modelling: clean a flight fact table
against carrier and airport dimensions, impute gaps, build geographic, calendar
and categorical features, profile data quality, split and rebalance the rare
class, train a boosted-tree classifier and evaluate stored or fresh scores.

Subpackages:

* ``sources``   - table readers with declared schemas, writers and exports.
* ``functions`` - Column-level helpers (name normalisation, calendar, geodesy).
* ``operators`` - DataFrame -> DataFrame operators and fitted stages.
* ``plans``     - the flight jobs, each a function of (spark, folder).
* ``streaming`` - incremental scoring of newly delivered flight records.
"""

__version__ = "0.3.0"
