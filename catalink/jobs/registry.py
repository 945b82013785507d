"""Every ready-made job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalink.jobs import catalog, io, pipeline, recommend, reports, search

Job = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Job]:
    names = [n for n, v in vars(module).items() if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == module.__name__]
    return {n: getattr(module, n) for n in names if _takes_tables(getattr(module, n))}


def _takes_tables(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return code is not None and code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "tables_dir")


JOBS: dict[str, Job] = {}
for _module in (catalog, search, pipeline, reports, io, recommend):
    JOBS.update(_public(_module))
