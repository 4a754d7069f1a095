"""Ship Python helper code to executors with the task itself.

Functions run by pandas UDFs are normally pickled by reference, so every
executor must have this package installed.  Registering a module by value
makes the functions travel inside the task instead.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
