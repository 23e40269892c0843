"""Analytics for fleets of electricity meters on Apache Spark.

The library prepares meter and weather data, forecasts load, provisions capacity and estimates appliance
power. ``meterflow.plans`` contains the predefined queries and jobs; the other packages provide the DataFrame
operators they are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialized with them and executors don't
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
