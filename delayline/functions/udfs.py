"""Registration of modules whose Python helpers run inside Spark tasks.

Arrow-batched UDFs defined in these modules are shipped to the Python workers by
value, so executors need no separate install of this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
