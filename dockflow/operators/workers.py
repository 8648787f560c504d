"""Make the package importable inside Python workers.

Grouped pandas functions run in Python worker processes on the executors.
Registering the package for pickling by value ships its code with each task,
so executors need no installed copy.
"""

from __future__ import annotations

import sys

_registered = False


def ship_package() -> None:
    global _registered
    if _registered:
        return
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["dockflow"])
    _registered = True
