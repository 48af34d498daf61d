"""Cohort and survival analytics for hospital registries, on PySpark.

* ``functions``: column expressions.
* ``operators``: reusable ``DataFrame -> DataFrame`` steps, tests and models.
* ``sources``: reading extracts and storing results.
* ``plans``: the vaccination study, composed from the operators.
* ``jobs`` and ``streaming``: entry points that take a session and folders.
"""

import sys

from pyspark import cloudpickle

# The few NumPy helpers that run inside tasks travel with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
