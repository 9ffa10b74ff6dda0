"""Ship worker-side Python code with the task instead of installing it.

Modules whose functions run inside ``mapInPandas`` / ``applyInPandas`` are
registered here so PySpark's cloudpickle serialises them by value; executors
then need only the standard scientific stack (numpy, pandas, pyarrow), not
this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
